"""DuckDB SQL equivalents of the queries in :mod:`flowsieve.queries.features`."""

from flowsieve.queries.common_sql import (
    CATEGORICAL_FEATURES,
    IS_COMPLETE,
    NUMERIC_FEATURES,
    fitted_slots_ctes,
    build_query,
    unpivot_sql,
    vectors,
)

CATEGORY_INDEX = build_query(fitted_slots_ctes("training"), "SELECT * FROM categories")

ONE_HOT_ENCODE = build_query(
    fitted_slots_ctes("training"),
    f"""blocks AS (
        SELECT feature, place, count(category) AS width,
               sum(count(category)) OVER (ORDER BY place) - count(category) AS first_slot
        FROM (SELECT unnest({CATEGORICAL_FEATURES}) AS feature, unnest(range(7)) AS place)
        LEFT JOIN categories USING (feature) GROUP BY feature, place)""",
    f"""SELECT conn_id, list(coalesce(category_index, width)::INTEGER ORDER BY place) AS indices,
               coalesce(list((first_slot + category_index)::INTEGER ORDER BY place)
                        FILTER (category_index IS NOT NULL), []) AS hot_slots,
               sum(width)::INTEGER AS n_slots
        FROM (SELECT *, value AS category FROM {unpivot_sql("examples", CATEGORICAL_FEATURES)})
        JOIN blocks USING (feature) LEFT JOIN categories USING (feature, category)
        GROUP BY conn_id""",
)

_IMPUTED_COLUMNS = ", ".join(
    f"if(isfinite({name}), {name}, coalesce(avg({name}) FILTER (isfinite({name})) OVER (), 0)) AS {name}"
    for name in NUMERIC_FEATURES
)
_N_FILLED = " + ".join(f"if(isfinite(c.{name}), 0, 1)" for name in NUMERIC_FEATURES)

ASSEMBLE_FILLED_VECTORS = build_query(
    f"filled AS (SELECT * REPLACE ({_IMPUTED_COLUMNS}), {_N_FILLED} AS n_filled FROM connections c)",
    vectors("filled", "(SELECT * REPLACE (1 AS std_dev) FROM model_slots)"),
    "SELECT conn_id, n_filled, v AS raw_vector FROM filled_vectors",
)

SCALER_STATISTICS = build_query(
    fitted_slots_ctes("training"),
    "SELECT *, if(std_dev = 0, 0, 1 / std_dev) AS scale_factor FROM fitted_slots",
)

PREPARE_FEATURE_TABLE = build_query(
    fitted_slots_ctes("training"),
    vectors("examples", "fitted_slots"),
    """SELECT conn_id, split, class_index, class_name != 'normal' AS is_attack, v AS features
       FROM examples_vectors JOIN (
           SELECT class_name,
                  (row_number() OVER (ORDER BY count(*) DESC, class_name) - 1)::INTEGER
                      AS class_index
           FROM examples GROUP BY class_name
       ) USING (class_name)""",
)

_LIVE_CATEGORIES_CTE = f"""
live_categories AS (
    SELECT * EXCLUDE (value), value AS category
    FROM {unpivot_sql("live", CATEGORICAL_FEATURES, "conn_id, sensor_id, received_at")})"""

APPLY_SAVED_PREPROCESSING = build_query(
    vectors("live"),
    _LIVE_CATEGORIES_CTE,
    f"""SELECT conn_id,
               if({IS_COMPLETE}, list_filter(range(len(v)), lambda s: v[s + 1] != 0)::INTEGER[],
                  NULL) AS slots,
               if({IS_COMPLETE}, list_filter(v, lambda entry: entry != 0), NULL) AS entries,
               n_unmatched
        FROM live_vectors JOIN (
            SELECT conn_id, (count(*) - count(slot))::INTEGER AS n_unmatched
            FROM live_categories LEFT JOIN model_slots USING (feature, category) GROUP BY conn_id
        ) USING (conn_id)""",
)

UNSEEN_CATEGORIES = build_query(
    _LIVE_CATEGORIES_CTE,
    """SELECT feature, category, count(*) AS n_connections,
              count(*) / (SELECT count(*) FROM live) AS share,
              count(DISTINCT sensor_id) AS n_sensors, min(received_at) AS first_received_at
       FROM live_categories ANTI JOIN model_slots USING (feature, category)
       WHERE category IS NOT NULL GROUP BY feature, category""",
)
