"""DuckDB SQL equivalents of the :mod:`flowsieve.queries.training` queries that need no fitting."""

from flowsieve.queries.common_sql import assignment_ctes, build_query

CENTRE_UPDATE_STEP = build_query(
    assignment_ctes("complete"),
    """moved AS (
        SELECT cluster_no, max(n) AS n, max(cost) AS cost, list(mean ORDER BY slot) AS mean
        FROM (SELECT cluster_no, slot, count(*) AS n, sum(distance ** 2) AS cost, avg(entry) AS mean
              FROM (SELECT cluster_no, distance, unnest(v) AS entry, unnest(range(len(v))) AS slot
                    FROM complete_assigned)
              GROUP BY ALL)
        GROUP BY cluster_no)""",
    """SELECT cluster_no, coalesce(n, 0) AS n_rows, coalesce(mean, centre) AS new_centre,
              list_distance(centre, new_centre) AS shift, coalesce(cost, 0) AS cost_before
       FROM model_centres LEFT JOIN moved USING (cluster_no) WHERE model_name = '23'""",
)

SAVED_MODEL_PARAMETERS = """
SELECT * FROM saved_models JOIN (
    SELECT model_name, count(*) AS n_centres, count(DISTINCT centre) AS n_distinct_centres
    FROM model_centres GROUP BY model_name
) USING (model_name), (
    SELECT count(*) AS n_slots, count(*) FILTER (category IS NULL) AS n_numeric_slots,
           count(*) FILTER (std_dev = 0) AS n_constant_slots
    FROM model_slots)
"""
