"""DuckDB SQL equivalents of the queries in :mod:`flowsieve.queries.labels`."""

from flowsieve.queries.common_sql import CLASS_NAME, assignment_ctes, build_query

_CLASS_DICTIONARY_CTE = """
dictionary AS (
    SELECT class_name, count(*) AS n_rows, count(DISTINCT label) AS n_spellings,
           (row_number() OVER (ORDER BY count(*) DESC, class_name) - 1)::INTEGER AS class_index
    FROM classed GROUP BY class_name)"""

LABEL_DISTRIBUTION = build_query(
    _CLASS_DICTIONARY_CTE,
    """SELECT class_name, n_rows, n_rows / sum(n_rows) OVER () AS share, class_index,
              class_index < 23 AS in_top_23, class_name = 'normal' AS is_normal, n_spellings
       FROM dictionary""",
)

ENCODE_LABELS = build_query(
    _CLASS_DICTIONARY_CTE,
    f"""SELECT review_id, class_name, class_index,
               (class_name != 'normal')::INTEGER AS binary_label,
               CASE WHEN class_name IS NULL THEN 'no_class'
                    WHEN class_index IS NULL THEN 'unseen' ELSE 'known' END AS outcome
        FROM (SELECT DISTINCT review_id, {CLASS_NAME} AS class_name FROM label_reviews)
        LEFT JOIN dictionary USING (class_name)""",
)

MERGE_LABEL_REVIEWS = build_query(
    """SELECT conn_id, coalesce(r.class_name, h.class_name) AS class_name,
              if(review_id IS NULL, 'original', 'updated') AS origin, review_id
       FROM history h LEFT JOIN latest_reviews r USING (conn_id)
       UNION ALL
       SELECT conn_id, class_name, 'inserted', review_id FROM latest_reviews
       WHERE conn_id IN (SELECT conn_id FROM live_connections)
         AND conn_id NOT IN (SELECT conn_id FROM connections)"""
)

SUSPECT_LABELS = build_query(
    assignment_ctes("examples"),
    """majorities AS (
        SELECT cluster_no, class_name AS majority_class,
               count(*) / sum(count(*)) OVER (PARTITION BY cluster_no) AS purity
        FROM examples_assigned GROUP BY cluster_no, class_name QUALIFY purity >= 0.95)""",
    """SELECT conn_id, class_name, cluster_no, distance, majority_class, purity
       FROM examples_assigned JOIN majorities USING (cluster_no)
       WHERE class_name != majority_class""",
)
