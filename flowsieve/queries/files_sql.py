"""DuckDB SQL equivalents of the queries in :mod:`flowsieve.queries.files`."""

from flowsieve.queries.common_sql import FEATURE_NAMES, PARSED_LINES_CTES, build_query

SCHEMA_FROM_NAMES = """
WITH fields AS (
    SELECT line_no, trim(split_part(line_text, ':', 1), ' ' || chr(9)) AS field_name,
           if(trim(split_part(line_text, ':', 2), ' .' || chr(9)) = 'continuous',
              'numeric', 'categorical') AS field_role
    FROM feature_names
    WHERE contains(line_text, ':') AND line_no > (SELECT min(line_no) FROM feature_names)
    UNION ALL SELECT max(line_no) + 1, 'label', 'label' FROM feature_names)
SELECT (row_number() OVER (ORDER BY line_no) - 1)::INTEGER AS field_no, field_name,
       if(field_role = 'numeric', 'double', 'string') AS data_type, field_role,
       (row_number() OVER (PARTITION BY field_role ORDER BY line_no) - 1)::INTEGER AS role_no
FROM fields
"""

READ_FILES_PERMISSIVE = build_query(
    PARSED_LINES_CTES,
    f"""SELECT file_id, {", ".join(FEATURE_NAMES)}, label,
               n_fields != 42 OR first_bad IS NOT NULL AS is_damaged
        FROM parsed""",
)

INGEST_CONNECTION_FILES = build_query(
    PARSED_LINES_CTES,
    f"SELECT file_id, {', '.join(FEATURE_NAMES)}, class_name FROM parsed WHERE reason IS NULL",
)

REJECTED_LINES = build_query(
    PARSED_LINES_CTES,
    """SELECT file_id, line_no, line_text, n_fields, reason,
              if(n_fields = 42, coalesce(first_bad, first_empty), NULL) AS feature
       FROM parsed WHERE reason IS NOT NULL""",
)

FILE_SHAPE_REPORT = build_query(
    PARSED_LINES_CTES,
    """declared AS (
        SELECT (count(*) + 1)::INTEGER AS n_columns FROM feature_names
        WHERE contains(line_text, ':') AND line_no > (SELECT min(line_no) FROM feature_names))""",
    """SELECT file_id, count(*) AS n_lines, count(*) - count(n_fields) AS n_blank,
              count(n_fields) AS n_rows, n_columns,
              count(*) FILTER (n_fields = n_columns) AS n_full,
              min(n_fields) AS min_fields, max(n_fields) AS max_fields
       FROM connection_lines LEFT JOIN parsed USING (file_id, line_no), declared
       GROUP BY file_id, n_columns""",
)

EXPORT_CLASS_FOLDERS = build_query(
    """SELECT class_name, count(*) AS n_rows, count(DISTINCT sensor_id) AS n_sensors,
              min(conn_id) AS min_conn_id, max(conn_id) AS max_conn_id
       FROM classed GROUP BY class_name"""
)

REDUCED_DATA_SET = build_query(
    """SELECT class_name, count(*) AS n_rows, (count(*) + 9) // 10 AS n_kept
       FROM examples GROUP BY class_name"""
)
