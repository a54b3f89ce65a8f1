"""DuckDB SQL equivalents of the exact queries in :mod:`flowsieve.queries.exploration`."""

from flowsieve.queries.common_sql import (
    CATEGORICAL_FEATURES,
    FEATURE_NAMES,
    NUMERIC_FEATURES,
    build_query,
    unpivot_sql,
)

FEATURE_QUALITY_REPORT = f"""
SELECT feature, 'numeric' AS field_role, count(*) AS n_rows,
       count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(value)) AS n_not_finite,
       count(*) FILTER (isfinite(value) AND value < 0) AS n_negative,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       NULL::BIGINT AS n_categories,
       count(DISTINCT value) FILTER (isfinite(value)) < 2 AS is_constant
FROM {unpivot_sql("connections", NUMERIC_FEATURES)} GROUP BY feature
UNION ALL
SELECT feature, 'categorical', count(*), count(*) FILTER (value IS NULL), 0, 0, NULL, NULL,
       count(DISTINCT value), count(DISTINCT value) < 2
FROM {unpivot_sql("connections", CATEGORICAL_FEATURES)} GROUP BY feature
"""

CLASS_FEATURE_STATISTICS = build_query(
    f"""finite AS (
        SELECT class_name, feature, if(isfinite(value), value, NULL) AS x
        FROM {unpivot_sql("classed", NUMERIC_FEATURES, "class_name")})""",
    """SELECT class_name, feature, count(x) AS n_values, avg(x) AS mean_value,
              if(count(x) > 1 AND min(x) = max(x), 0, stddev_samp(x)) AS std_dev,
              min(x) AS min_value, max(x) AS max_value
       FROM finite GROUP BY class_name, feature""",
)

TABLE_SHAPE = build_query(f"""SELECT (SELECT count(*) FROM connections) AS n_rows,
               (SELECT count(*) FROM (DESCRIBE connections))::INTEGER AS n_columns,
               {len(FEATURE_NAMES)} AS n_features, (SELECT count(*) FROM classed) AS n_classed,
               (SELECT count(*) FROM complete) AS n_complete,
               (SELECT count(*) FROM examples) AS n_usable""")

LABEL_CONFLICTS = build_query(
    f"""votes AS (
        SELECT class_name, count(*) AS n, count(*) OVER equal_rows AS n_classes,
               row_number() OVER (equal_rows ORDER BY count(*) DESC, class_name) AS rank_no
        FROM classed GROUP BY class_name, {", ".join(FEATURE_NAMES)}
        WINDOW equal_rows AS (PARTITION BY {", ".join(FEATURE_NAMES)}))""",
    """SELECT class_name, sum(n)::BIGINT AS n_rows,
              sum(if(n_classes > 1, n, 0))::BIGINT AS n_contested,
              sum(if(rank_no > 1, n, 0))::BIGINT AS n_outvoted
       FROM votes GROUP BY class_name""",
)
