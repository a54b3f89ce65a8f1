"""Shared SQL fragments for the DuckDB reference queries.

The queries favour simplicity over performance, cross joining rows with centres and using
unpartitioned windows. They share no code with the library and are meant for small tables only.
"""

# Feature columns of the traffic tables in schema order, followed by the categorical subset.
FEATURE_NAMES = """
    duration_s protocol service end_state bytes_out bytes_in same_endpoint bad_fragments
    urgent_packets risky_actions login_failures signed_in breach_signs admin_shells
    elevation_tries admin_ops files_created shells_opened guarded_files relay_commands
    admin_account guest_account burst_host_conns burst_svc_conns burst_stall_rate
    burst_svc_stall_rate burst_refuse_rate burst_svc_refuse_rate burst_same_svc_rate
    burst_other_svc_rate burst_other_host_rate past_host_conns past_svc_conns past_same_svc_rate
    past_other_svc_rate past_same_port_rate past_other_host_rate past_stall_rate
    past_svc_stall_rate past_refuse_rate past_svc_refuse_rate
""".split()
CATEGORICAL_FEATURES = """
    protocol service end_state same_endpoint signed_in admin_account guest_account
""".split()
NUMERIC_FEATURES = [name for name in FEATURE_NAMES if name not in CATEGORICAL_FEATURES]

IS_COMPLETE = (
    "coalesce("
    + " AND ".join(f"isfinite({name})" for name in NUMERIC_FEATURES)
    + ", false)"
)
CLASS_NAME = "nullif(trim(label, '.'), '')"
DIGEST = "md5(conn_id::VARCHAR || ':42')"
BUCKET = f"(('0x' || substr({DIGEST}, 1, 8))::BIGINT % 10)::INTEGER"

_BASE_CTES = f"""
history AS (
    SELECT *, {CLASS_NAME} AS class_name, if({BUCKET} = 9, 'test', 'train') AS split
    FROM connections),
classed AS (SELECT * FROM history WHERE class_name IS NOT NULL),
complete AS (SELECT * FROM history WHERE {IS_COMPLETE}),
examples AS (SELECT * FROM classed WHERE {IS_COMPLETE}),
training AS (SELECT * FROM examples WHERE split = 'train'),
live AS (SELECT DISTINCT * FROM live_connections),
complete_live AS (SELECT * FROM live WHERE {IS_COMPLETE}),
latest_reviews AS (
    SELECT conn_id, review_id, {CLASS_NAME} AS class_name
    FROM label_reviews WHERE {CLASS_NAME} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
"""


def build_query(*parts: str) -> str:
    """Build a query from the base CTEs and ``parts``: any extra CTEs, then the final SELECT."""
    return f"WITH {','.join([_BASE_CTES, *parts[:-1]])}\n{parts[-1]}"


def unpivot_sql(table: str, columns: list[str], keys: str = "conn_id") -> str:
    """Build a subquery that unpivots ``columns`` into ``feature`` and ``value`` pairs."""
    values = ", ".join(columns)
    return f"(SELECT {keys}, unnest({columns}) AS feature, unnest([{values}]) AS value FROM {table})"


def unscaled_value_sql(feature: str, category: str) -> str:
    """Build an expression for a row's unscaled value in the slot of a feature and category."""
    cases = [f"WHEN '{name}' THEN {name}" for name in NUMERIC_FEATURES]
    cases += [
        f"WHEN '{name}' THEN if({name} = {category}, 1, 0)"
        for name in CATEGORICAL_FEATURES
    ]
    return f"CASE {feature} {' '.join(cases)} END"


def fitted_slots_ctes(table: str) -> str:
    """Build the ``categories`` and ``fitted_slots`` CTEs, fitted on ``table``."""
    return f"""
    categories AS (
        SELECT feature, value AS category, count(*) AS n_rows,
               (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1)::INTEGER
                   AS category_index
        FROM {unpivot_sql(table, CATEGORICAL_FEATURES)} WHERE value IS NOT NULL GROUP BY feature, value),
    slot_order AS (
        SELECT feature, category, row_number() OVER (
            ORDER BY list_position({NUMERIC_FEATURES + CATEGORICAL_FEATURES}, feature), category_index) - 1 AS slot
        FROM (SELECT unnest({NUMERIC_FEATURES}) AS feature UNION ALL BY NAME SELECT * FROM categories)),
    fitted_slots AS (
        SELECT slot, feature, category, avg(entry) AS mean_value,
               if(min(entry) = max(entry), 0, stddev_samp(entry)) AS std_dev
        FROM (SELECT s.*, {unscaled_value_sql("feature", "category")} AS entry FROM slot_order s, {table})
        GROUP BY slot, feature, category)"""


def vectors(table: str, slots_table: str = "model_slots") -> str:
    """Build the ``<table>_vectors`` CTE, which adds the scaled feature vector ``v``."""
    scaled_value = f"if(s.std_dev = 0, 0, {unscaled_value_sql('s.feature', 's.category')} / s.std_dev)"
    return f"""
    {table}_vectors AS MATERIALIZED (
        SELECT r.*, list_transform(all_slots, lambda s: {scaled_value}) AS v
        FROM {table} r, (SELECT list(struct_pack(feature, category, std_dev) ORDER BY slot)
                        AS all_slots FROM {slots_table}))"""


def assignment_ctes(table: str) -> str:
    """Build the ``<table>_assigned`` CTE, adding ``cluster_no`` and ``distance`` for model 23."""
    return f"""{vectors(table)},
    {table}_assigned AS MATERIALIZED (
        SELECT * FROM {table}_vectors JOIN (
            SELECT conn_id, cluster_no, list_distance(v, centre) AS distance
            FROM {table}_vectors, model_centres WHERE model_name = '23'
            QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY distance, cluster_no) = 1
        ) USING (conn_id))"""


def assignment_per_model_ctes(
    table: str, condition: str = "list_dot_product(v, v) > 0"
) -> str:
    """Build the ``each_assigned`` CTE: per-model assignments of rows matching ``condition``."""
    return f"""{vectors(table)},
    each_assigned AS MATERIALIZED (
        SELECT conn_id, split, class_name, v, model_name, best.cluster_no, best.distance
        FROM {table}_vectors JOIN (
            SELECT conn_id, model_name, min(struct_pack(
                distance := if(distance_measure = 'cosine',
                               list_cosine_distance(v, centre), list_distance(v, centre)),
                cluster_no)) AS best
            FROM {table}_vectors, (SELECT * FROM model_centres JOIN saved_models USING (model_name))
            WHERE {condition} GROUP BY conn_id, model_name
        ) USING (conn_id))"""


def cluster_names(table: str) -> str:
    """Build the ``cluster_names`` CTE: the majority class in ``table`` per cluster of model 23."""
    return f"""
    cluster_names AS (
        SELECT cluster_no,
               coalesce(first(class_name ORDER BY n DESC, class_name), 'unknown') AS predicted_class
        FROM model_centres LEFT JOIN (
            SELECT cluster_no, class_name, count(*) AS n FROM {table} GROUP BY ALL
        ) USING (cluster_no)
        WHERE model_name = '23' GROUP BY cluster_no)"""


# ``verdicts``: model 23's prediction for each live connection, using historical cluster labels.
VERDICT_CTES = (
    assignment_ctes("examples"),
    assignment_ctes("complete_live"),
    cluster_names("examples_assigned"),
    """verdicts AS (
        SELECT conn_id, live.sensor_id, cluster_no, distance, predicted_class,
               predicted_class != 'normal' AS is_attack,
               coalesce(live.started_at, live.received_at) AS seen_at
        FROM live LEFT JOIN complete_live_assigned USING (conn_id)
        LEFT JOIN cluster_names USING (cluster_no))""",
)


def silhouettes(
    name: str, table: str, scope: str = "0", group: str = "cluster_no", v: str = "v"
) -> str:
    """Build the ``<name>`` CTE: each row's ``silhouette`` and ``neighbour`` in its ``scope``."""
    return f"""
    {name}_rows AS MATERIALIZED (
        SELECT conn_id, {scope} AS scope, {group} AS own, {v} AS x FROM {table}),
    {name}_groups AS MATERIALIZED (
        SELECT scope, own AS other, max(n) AS n, list(mean ORDER BY slot) AS mean,
               sum(variance) AS spread
        FROM (SELECT scope, own, slot, count(*) AS n, avg(entry) AS mean, var_pop(entry) AS variance
              FROM (SELECT scope, own, unnest(x) AS entry, unnest(range(len(x))) AS slot
                    FROM {name}_rows)
              GROUP BY ALL)
        GROUP BY scope, own),
    {name} AS (
        SELECT conn_id, scope, own, b.other AS neighbour,
               CASE WHEN b.gap IS NULL THEN NULL
                    WHEN a IS NULL OR greatest(a, b.gap) = 0 THEN 0
                    ELSE (b.gap - a) / greatest(a, b.gap) END AS silhouette
        FROM (SELECT conn_id, scope, own,
                     max(gap * n / nullif(n - 1, 0)) FILTER (own = other) AS a,
                     min(struct_pack(gap, other)) FILTER (own != other) AS b
              FROM (SELECT conn_id, scope, own, other, n,
                           list_distance(x, mean) ** 2 + spread AS gap
                    FROM {name}_rows JOIN {name}_groups USING (scope))
              GROUP BY ALL))"""


def class_counts_sql(table: str, keys: str, label: str, prediction: str) -> str:
    """Build a subquery counting the true, predicted and correct rows per class (``kind``)."""
    return f"""(
        SELECT {keys}, kind, coalesce(n_true, 0) AS n_true, coalesce(n_predicted, 0) AS n_predicted,
               coalesce(n_correct, 0) AS n_correct
        FROM (SELECT {keys}, {label} AS kind, count(*) AS n_true,
                     count(*) FILTER (({label}) = ({prediction})) AS n_correct FROM {table} GROUP BY ALL)
        FULL JOIN (SELECT {keys}, {prediction} AS kind, count(*) AS n_predicted FROM {table} GROUP BY ALL)
        USING ({keys}, kind))"""


def weighted_f1_sql(
    alias: str, table: str, keys: str, label: str, prediction: str
) -> str:
    """Build a subquery computing each group's weighted F1 score as ``<alias>``."""
    return f"""(
        SELECT {keys}, sum(n_true * 2 * n_correct / (n_true + n_predicted)) / sum(n_true) AS {alias}
        FROM {class_counts_sql(table, keys, label, prediction)} GROUP BY ALL)"""


def _parse_number_sql(position: int) -> str:
    decimal_pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(fields[{position}] AS DOUBLE)"
    is_decimal = f"regexp_full_match(fields[{position}], '{decimal_pattern}')"
    return f"if({is_decimal} AND isfinite({value}), {value}, NULL)"


_TYPED_FIELDS = ", ".join(
    (
        f"{_parse_number_sql(position)} AS {name}"
        if name in NUMERIC_FEATURES
        else f"nullif(fields[{position}], '') AS {name}"
    )
    for position, name in enumerate([*FEATURE_NAMES, "label"], start=1)
)
_FIRST_INVALID_FIELD_CASES = " ".join(
    f"WHEN {name} IS NULL AND fields[{FEATURE_NAMES.index(name) + 1}] != '' THEN '{name}'"
    for name in NUMERIC_FEATURES
)
_FIRST_EMPTY_FIELD_CASES = " ".join(
    f"WHEN fields[{FEATURE_NAMES.index(name) + 1}] = '' THEN '{name}'"
    for name in NUMERIC_FEATURES
)

# Split on double quotes: odd segments (1-based) are unquoted, so only their commas are delimiters.
PARSED_LINES_CTES = f"""
cut AS MATERIALIZED (
    SELECT *, string_split(array_to_string(list_transform(
        string_split(line_text, '"'),
        lambda piece, place: if(place % 2 = 1, replace(piece, ',', chr(10)), piece)), ''), chr(10))
        AS fields
    FROM connection_lines WHERE trim(line_text, ' ') != ''),
typed AS MATERIALIZED (SELECT *, len(fields)::INTEGER AS n_fields, {_TYPED_FIELDS} FROM cut),
faults AS (
    SELECT *, CASE {_FIRST_INVALID_FIELD_CASES} END AS first_bad, CASE {_FIRST_EMPTY_FIELD_CASES} END AS first_empty,
           {CLASS_NAME} AS class_name
    FROM typed),
parsed AS (
    SELECT *, CASE WHEN n_fields < 42 THEN 'too_few_fields'
                   WHEN n_fields > 42 THEN 'too_many_fields'
                   WHEN first_bad IS NOT NULL THEN 'bad_number'
                   WHEN first_empty IS NOT NULL THEN 'missing_number'
                   WHEN class_name IS NULL THEN 'no_class' END AS reason
    FROM faults)"""
