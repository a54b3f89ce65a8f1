"""DuckDB SQL equivalents of the exact queries in :mod:`flowsieve.queries.evaluation`."""

from flowsieve.queries.common_sql import (
    BUCKET,
    FEATURE_NAMES,
    assignment_ctes,
    assignment_per_model_ctes,
    class_counts_sql,
    cluster_names,
    silhouettes,
    build_query,
    weighted_f1_sql,
)

_PREDICTION_CTES = (
    assignment_ctes("examples"),
    cluster_names("examples_assigned WHERE split = 'train'"),
    """predicted AS (
        SELECT *, class_name != 'normal' AS attack, predicted_class != 'normal' AS alarm
        FROM examples_assigned JOIN cluster_names USING (cluster_no))""",
)


def _test_metrics_sql(key: str) -> str:
    return f"""
    FROM (SELECT {key}, count(*) AS n_rows,
                 avg((class_name = predicted_class)::INTEGER) AS accuracy,
                 (avg(alarm::INTEGER) FILTER (attack)
                  + avg((NOT alarm)::INTEGER) FILTER (NOT attack)) / 2 AS auc
          FROM tested GROUP BY {key})
    JOIN {weighted_f1_sql("f1_binary", "tested", key, "attack", "alarm")} USING ({key})
    JOIN {weighted_f1_sql("f1_multi", "tested", key, "class_name", "predicted_class")} USING ({key})"""


EVALUATE_SAVED_KMEANS = build_query(
    *_PREDICTION_CTES,
    silhouettes("scored", "examples_assigned", "split"),
    f"""SELECT split, n_rows, silhouette, auc, f1_binary, f1_multi
        FROM (SELECT split, count(*) AS n_rows,
                     (avg(alarm::INTEGER) FILTER (attack)
                      + avg((NOT alarm)::INTEGER) FILTER (NOT attack)) / 2 AS auc
              FROM predicted GROUP BY split)
        JOIN (SELECT scope AS split, avg(silhouette) AS silhouette FROM scored GROUP BY ALL)
            USING (split)
        JOIN {weighted_f1_sql("f1_binary", "predicted", "split", "attack", "alarm")} USING (split)
        JOIN {weighted_f1_sql("f1_multi", "predicted", "split", "class_name", "predicted_class")}
            USING (split)""",
)

CONFUSION_MATRIX = build_query(
    *_PREDICTION_CTES,
    """SELECT class_name, predicted_class, count(*) AS n_rows,
              count(*) / sum(count(*)) OVER (PARTITION BY class_name) AS share_of_class,
              CASE WHEN class_name = predicted_class THEN 'correct'
                   WHEN class_name = 'normal' THEN 'false_alarm'
                   WHEN predicted_class = 'normal' THEN 'missed_attack'
                   ELSE 'wrong_attack' END AS outcome
       FROM predicted WHERE split = 'test' GROUP BY class_name, predicted_class""",
)

PER_CLASS_F1 = build_query(
    *_PREDICTION_CTES,
    f"""SELECT split, kind AS class_name, n_true, n_predicted, n_correct,
               if(n_predicted = 0, 0, n_correct / n_predicted) AS precision_score,
               if(n_true = 0, 0, n_correct / n_true) AS recall_score,
               2 * n_correct / (n_true + n_predicted) AS f1,
               f1 * n_true / sum(n_true) OVER (PARTITION BY split) AS weighted_f1
        FROM {class_counts_sql("predicted", "split", "class_name", "predicted_class")}""",
)

LITERAL_INDEX_METRICS = build_query(
    assignment_ctes("examples"),
    """dictionary AS (
        SELECT class_name, row_number() OVER (ORDER BY count(*) DESC, class_name) - 1 AS class_index
        FROM examples GROUP BY class_name)""",
    """flagged AS (
        SELECT split, cluster_no, class_index,
               if(cluster_no = (SELECT class_index FROM dictionary WHERE class_name = 'normal'),
                  0, 1) AS flag
        FROM examples_assigned JOIN dictionary USING (class_name))""",
    f"""SELECT split, n_rows, auc, f1_gross, f1_multi
        FROM (SELECT split, count(*) AS n_rows,
                     (avg(flag) FILTER (class_index > 0)
                      + avg(1 - flag) FILTER (class_index = 0)) / 2 AS auc
              FROM flagged GROUP BY split)
        JOIN {weighted_f1_sql("f1_gross", "flagged", "split", "class_index", "flag")} USING (split)
        JOIN {weighted_f1_sql("f1_multi", "flagged", "split", "class_index", "cluster_no")}
            USING (split)""",
)

COMPARE_SAVED_MODELS = build_query(
    assignment_per_model_ctes("examples"),
    """leaders AS (
        SELECT model_name, cluster_no, first(class_name ORDER BY n DESC, class_name) AS leader
        FROM (SELECT model_name, cluster_no, class_name, count(*) AS n
              FROM each_assigned WHERE split = 'train' GROUP BY ALL)
        GROUP BY model_name, cluster_no)""",
    """predicted AS (
        SELECT model_name, split, cluster_no, class_name, coalesce(leader, 'unknown') AS guess
        FROM each_assigned LEFT JOIN leaders USING (model_name, cluster_no))""",
    "tested AS (SELECT * FROM predicted WHERE split = 'test')",
    f"""SELECT model_name, n_occupied, train_purity, test_accuracy, test_f1,
               row_number() OVER (ORDER BY round(test_f1, 6) DESC NULLS LAST,
                                           k, model_name)::INTEGER AS rank_no
        FROM (SELECT model_name, count(DISTINCT cluster_no) FILTER (split = 'train') AS n_occupied,
                     avg((class_name = guess)::INTEGER) FILTER (split = 'train') AS train_purity,
                     avg((class_name = guess)::INTEGER) FILTER (split = 'test') AS test_accuracy
              FROM predicted GROUP BY model_name)
        JOIN saved_models USING (model_name)
        LEFT JOIN {weighted_f1_sql("test_f1", "tested", "model_name", "class_name", "guess")}
            USING (model_name)""",
)

CLUSTERING_AGREEMENT = build_query(
    assignment_per_model_ctes("examples"),
    """sizes AS (
        SELECT model_name, count(*) OVER (PARTITION BY model_name) AS n,
               count(*) OVER (PARTITION BY model_name, cluster_no) AS in_cluster,
               count(*) OVER (PARTITION BY model_name, class_name) AS in_class,
               count(*) OVER (PARTITION BY model_name, cluster_no, class_name) AS in_both
        FROM each_assigned)""",
    """totals AS (
        SELECT model_name, n, sum(in_both - 1) / 2 AS together, sum(in_cluster - 1) / 2 AS a,
               sum(in_class - 1) / 2 AS b, a * b / nullif(n * (n - 1) / 2, 0) AS expected,
               favg(ln(in_both * n / in_cluster / in_class)) AS information,
               favg(ln(n / in_class)) AS of_classes, favg(ln(n / in_cluster)) AS of_clusters
        FROM sizes GROUP BY model_name, n)""",
    """SELECT model_name, n AS n_rows,
              (together - expected) / nullif((a + b) / 2 - expected, 0) AS adjusted_rand,
              information / nullif(of_classes, 0) AS homogeneity,
              information / nullif(of_clusters, 0) AS completeness
       FROM totals""",
)

EVALUATE_ON_NOVEL_ROWS = build_query(
    *_PREDICTION_CTES,
    f"""tested AS (
        SELECT *, bool_and(split = 'test') OVER (PARTITION BY {", ".join(FEATURE_NAMES)}) AS is_novel
        FROM predicted QUALIFY split = 'test')""",
    _test_metrics_sql("is_novel"),
)

CROSS_VALIDATE_CLUSTER_NAMES = build_query(
    assignment_ctes("examples"),
    f"folded AS (SELECT {BUCKET} AS fold_no, cluster_no, class_name FROM examples_assigned)",
    """leaders AS (
        SELECT held_out AS fold_no, cluster_no,
               first(class_name ORDER BY n DESC, class_name) AS leader
        FROM (SELECT held_out, cluster_no, class_name, count(*) AS n
              FROM folded, range(10) folds(held_out) WHERE fold_no != held_out GROUP BY ALL)
        GROUP BY held_out, cluster_no)""",
    """tested AS (
        SELECT fold_no, class_name, coalesce(leader, 'unknown') AS predicted_class,
               class_name != 'normal' AS attack, predicted_class != 'normal' AS alarm
        FROM folded LEFT JOIN leaders USING (fold_no, cluster_no))""",
    _test_metrics_sql("fold_no"),
)

LEAVE_ONE_ATTACK_OUT = build_query(
    assignment_ctes("examples"),
    cluster_names("examples_assigned"),
    """leaders AS (
        SELECT left_out AS class_name, cluster_no, first(known ORDER BY n DESC, known) AS leader
        FROM (SELECT left_out, cluster_no, class_name AS known, count(*) AS n
              FROM examples_assigned, (SELECT DISTINCT class_name AS left_out FROM examples)
              WHERE class_name != left_out GROUP BY ALL)
        GROUP BY left_out, cluster_no)""",
    """SELECT class_name, count(*) AS n_rows,
              avg((predicted_class != 'normal')::INTEGER) AS flagged_share,
              avg((leader IS DISTINCT FROM 'normal')::INTEGER) AS flagged_share_if_unlabelled
       FROM examples_assigned JOIN cluster_names USING (cluster_no)
       LEFT JOIN leaders USING (class_name, cluster_no)
       WHERE class_name != 'normal' GROUP BY class_name""",
)
