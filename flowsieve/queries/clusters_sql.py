"""DuckDB reference SQL for the queries in :mod:`flowsieve.queries.clusters`."""

from flowsieve.queries.common_sql import (
    IS_COMPLETE,
    assignment_ctes,
    assignment_per_model_ctes,
    build_query,
    vectors,
)

ASSIGN_CLUSTERS = build_query(
    assignment_per_model_ctes("complete", "distance_measure = 'euclidean'"),
    """SELECT conn_id, model_name, cluster_no, distance ** 2 AS sq_distance
       FROM (SELECT conn_id, model_name FROM connections, saved_models
             WHERE distance_measure = 'euclidean')
       LEFT JOIN each_assigned USING (conn_id, model_name)""",
)

ASSIGN_CLUSTERS_COSINE = build_query(
    vectors("complete_live"),
    """nearest AS (
        SELECT conn_id, cluster_no, list_cosine_similarity(v, centre) AS similarity
        FROM complete_live_vectors, model_centres
        WHERE model_name = 'best' AND list_dot_product(v, v) > 0
        QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY similarity DESC, cluster_no) = 1
    )""",
    f"""SELECT conn_id, cluster_no, similarity,
               CASE WHEN NOT {IS_COMPLETE} THEN 'bad_numbers'
                    WHEN cluster_no IS NULL THEN 'zero_vector' ELSE 'assigned' END AS outcome
        FROM live LEFT JOIN nearest USING (conn_id)""",
)

CLUSTER_LABEL_COUNTS = build_query(
    assignment_per_model_ctes("examples"),
    """SELECT *,
              n_rows / sum(n_rows) OVER (PARTITION BY model_name, split, cluster_no)
                  AS share_of_cluster,
              n_rows / sum(n_rows) OVER (PARTITION BY model_name, split, class_name)
                  AS share_of_class
       FROM (SELECT model_name, split, cluster_no, class_name, count(*) AS n_rows
             FROM each_assigned GROUP BY ALL)""",
)

CLUSTER_PROFILE = build_query(
    assignment_ctes("examples"),
    """SELECT split, cluster_no, sum(n)::BIGINT AS n_rows,
              list(struct_pack(class_name, n_rows := n) ORDER BY n DESC, class_name) AS class_counts
       FROM (SELECT split, cluster_no, class_name, count(*) AS n
             FROM examples_assigned GROUP BY ALL)
       GROUP BY split, cluster_no""",
)

MAJORITY_LABEL_MAP = build_query(
    assignment_ctes("training"),
    """ranked AS (
        SELECT cluster_no, sum(n) AS n_all, max(n) AS n_top,
               list(class_name ORDER BY n DESC, class_name) AS classes
        FROM (SELECT cluster_no, class_name, count(*) AS n FROM training_assigned GROUP BY ALL)
        GROUP BY cluster_no)""",
    """SELECT cluster_no, coalesce(classes[1], 'unknown') AS predicted_class,
              predicted_class != 'normal' AS is_attack, coalesce(n_all, 0)::BIGINT AS n_train,
              coalesce(n_top, 0) AS n_majority, classes[2] AS runner_up
       FROM model_centres LEFT JOIN ranked USING (cluster_no) WHERE model_name = '23'""",
)

CLUSTER_SUMMARY = build_query(
    assignment_ctes("examples"),
    """occupied AS (
        SELECT cluster_no, count(*) AS n, count(DISTINCT class_name) AS kinds,
               max(n_class) / count(*) AS purity,
               count(*) FILTER (class_name = 'normal') / count(*) AS normal_share,
               entropy(class_name) AS entropy, avg(distance) AS mean_distance,
               max(distance) AS max_distance
        FROM (SELECT cluster_no, class_name, distance,
                     count(*) OVER (PARTITION BY cluster_no, class_name) AS n_class
              FROM examples_assigned)
        GROUP BY cluster_no)""",
    """SELECT cluster_no, coalesce(n, 0) AS n_rows, coalesce(kinds, 0) AS n_classes, purity,
              normal_share, entropy, mean_distance, max_distance
       FROM model_centres LEFT JOIN occupied USING (cluster_no) WHERE model_name = '23'""",
)

CLUSTER_MARKER_FEATURES = build_query(
    assignment_ctes("complete"),
    """entries AS (
        SELECT cluster_no, unnest(v) AS entry, unnest(range(len(v))) AS slot
        FROM complete_assigned)""",
    """deviations AS (
        SELECT cluster_no, slot, inside - overall AS deviation
        FROM (SELECT cluster_no, slot, favg(entry) AS inside FROM entries GROUP BY ALL)
        JOIN (SELECT slot, favg(entry) AS overall FROM entries GROUP BY ALL) USING (slot))""",
    """SELECT cluster_no,
              row_number() OVER (PARTITION BY cluster_no
                                 ORDER BY round(abs(deviation), 6) DESC, slot)::INTEGER AS rank_no,
              slot, feature, category, deviation
       FROM deviations JOIN model_slots USING (slot) QUALIFY rank_no <= 5""",
)

CLUSTER_REPORT_TEXT = build_query(
    assignment_per_model_ctes("examples"),
    """SELECT model_name,
              row_number() OVER (PARTITION BY model_name ORDER BY split DESC, cluster_no)
                  AS line_no,
              split || ' ' || cluster_no || ': ' || string_agg(
                  '[' || translate(class_name, chr(13) || chr(10), '  ') || ', ' || n || ']', ', '
                  ORDER BY n DESC, class_name) AS line_text
       FROM (SELECT model_name, split, cluster_no, class_name, count(*) AS n
             FROM each_assigned GROUP BY ALL)
       GROUP BY model_name, split, cluster_no""",
)
