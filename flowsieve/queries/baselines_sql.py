"""DuckDB reference SQL for the :mod:`flowsieve.queries.baselines` query that needs no fitting."""

DOMINANT_TOPIC = """
SELECT vec_id, if(top IS NULL, NULL, list_position(embedding, top) - 1)::INTEGER AS topic_no,
       top::DOUBLE AS weight
FROM (SELECT *, list_max(list_filter(embedding, lambda x: NOT isnan(x))) AS top FROM embeddings)
"""
