"""DuckDB SQL batch equivalents of the final results of :mod:`flowsieve.queries.streams`."""

from flowsieve.queries.common_sql import (
    PARSED_LINES_CTES,
    VERDICT_CTES,
    assignment_ctes,
    build_query,
)

STREAM_INGEST_FILES = build_query(
    PARSED_LINES_CTES,
    """SELECT file_id, count(*) FILTER (reason IS NULL) AS n_accepted, count(reason) AS n_rejected,
              count(*) FILTER (reason IS NULL AND class_name != 'normal') AS n_attack,
              coalesce(sum(bytes_out) FILTER (reason IS NULL), 0) AS total_bytes_out
       FROM parsed GROUP BY file_id""",
)

STREAM_SCORE_CONNECTIONS = build_query(
    *VERDICT_CTES, "SELECT * EXCLUDE (seen_at) FROM verdicts"
)

STREAM_SENSOR_ALERTS = build_query(
    *VERDICT_CTES,
    """SELECT sensor_id, date_trunc('hour', seen_at) AS hour_start, count(*) AS n_connections,
              count(*) - count(cluster_no) AS n_unscored, count(*) FILTER (is_attack) AS n_alerts,
              max(distance) AS max_distance
       FROM verdicts GROUP BY sensor_id, hour_start""",
)

STREAM_CLUSTER_PROFILE = build_query(
    assignment_ctes("examples"),
    """SELECT cluster_no, class_name, count(*) AS n_rows, min(started_at) AS first_started_at,
              max(started_at) AS last_started_at,
              row_number() OVER (PARTITION BY cluster_no
                                 ORDER BY count(*) DESC, class_name)::INTEGER AS rank_no
       FROM examples_assigned GROUP BY cluster_no, class_name""",
)

STREAM_REVIEW_CONFUSION = build_query(
    *VERDICT_CTES,
    """SELECT class_name, predicted_class, count(*) AS n_connections
       FROM verdicts JOIN latest_reviews USING (conn_id)
       WHERE cluster_no IS NOT NULL GROUP BY class_name, predicted_class""",
)
