"""DuckDB SQL equivalents of the exact queries in :mod:`flowsieve.queries.detection`."""

from flowsieve.queries.common_sql import (
    VERDICT_CTES,
    assignment_ctes,
    cluster_names,
    fitted_slots_ctes,
    build_query,
)


def _distance_from_normal_ctes(train_filter: str = "true") -> str:
    return f"""{assignment_ctes("examples")},
    scored AS (
        SELECT conn_id, sensor_id, split, class_name, class_name != 'normal' AS attack,
               min(list_distance(v, centre)) AS score
        FROM examples_vectors, model_centres
        WHERE model_name = '23' AND cluster_no IN (
            SELECT cluster_no FROM examples_assigned WHERE {train_filter} GROUP BY cluster_no
            HAVING 2 * count(*) FILTER (class_name = 'normal') > count(*))
        GROUP BY ALL)"""


DISTANCE_ROC_CURVE = build_query(
    _distance_from_normal_ctes(),
    """SELECT *,
              sum(n_attack) OVER falling / nullif(sum(n_attack) OVER (), 0) AS true_positive_rate,
              sum(n_normal) OVER falling / nullif(sum(n_normal) OVER (), 0) AS false_positive_rate
       FROM (SELECT round(score * 1000)::BIGINT AS threshold_milli,
                    count(*) FILTER (attack) AS n_attack, count(*) FILTER (NOT attack) AS n_normal
             FROM scored GROUP BY ALL)
       WINDOW falling AS (ORDER BY threshold_milli DESC)""",
)

DISTANCE_AUC_BY_SENSOR = build_query(
    _distance_from_normal_ctes(),
    """ranked AS (
        SELECT sensor_id, attack,
               rank() OVER (PARTITION BY sensor_id ORDER BY round(score, 6))
               + (count(*) OVER (PARTITION BY sensor_id, round(score, 6)) - 1) / 2 AS mid_rank
        FROM scored)""",
    """SELECT sensor_id, count(*) FILTER (attack) AS n_attack,
              count(*) FILTER (NOT attack) AS n_normal,
              (sum(mid_rank) FILTER (attack) - n_attack * (n_attack + 1) / 2)
              / nullif(n_attack * n_normal, 0) AS auc
       FROM ranked GROUP BY sensor_id""",
)

DETECTION_WITHIN_BUDGETS = build_query(
    _distance_from_normal_ctes("split = 'train'"),
    """thresholds AS (
        SELECT budget_percent, min(score) AS threshold
        FROM (SELECT score, count(*) OVER () AS n, count(*) OVER (ORDER BY score) AS n_passed
              FROM scored WHERE split = 'train' AND NOT attack),
             (VALUES (1), (5), (10)) budgets(budget_percent)
        WHERE 100 * (n - n_passed) <= budget_percent * n GROUP BY budget_percent)""",
    """SELECT budget_percent, threshold, class_name, count(*) AS n_rows,
              count(*) FILTER (round(score, 6) > round(threshold, 6)) AS n_flagged,
              n_flagged / n_rows AS flagged_share
       FROM scored, thresholds WHERE split = 'test'
       GROUP BY budget_percent, threshold, class_name""",
)

FARTHEST_CONNECTIONS = build_query(
    assignment_ctes("complete"),
    """SELECT sensor_id,
              row_number() OVER (PARTITION BY sensor_id
                                 ORDER BY round(distance, 6) DESC, conn_id)::INTEGER AS rank_no,
              conn_id, cluster_no, distance, service
       FROM complete_assigned QUALIFY rank_no <= 10""",
)

_OUTLIER_CTES = (
    assignment_ctes("complete"),
    assignment_ctes("complete_live"),
    """radii AS (
        SELECT cluster_no, list(distance ORDER BY distance)[(99 * count(*) + 99) // 100] AS radius
        FROM complete_assigned GROUP BY cluster_no)""",
    """outliers AS (
        SELECT * FROM complete_live_assigned LEFT JOIN radii USING (cluster_no)
        WHERE radius IS NULL OR round(distance, 6) > round(radius, 6))""",
)

DISTANCE_OUTLIERS = build_query(
    *_OUTLIER_CTES,
    "SELECT conn_id, sensor_id, cluster_no, distance, radius FROM outliers",
)

EXPLAIN_OUTLIERS = build_query(
    *_OUTLIER_CTES,
    """gaps AS (
        SELECT conn_id, cluster_no, slot, feature, category, v[slot + 1] - centre[slot + 1] AS gap
        FROM outliers JOIN model_centres USING (cluster_no), model_slots
        WHERE model_name = '23')""",
    """SELECT conn_id, cluster_no,
              row_number() OVER (PARTITION BY conn_id
                                 ORDER BY round(abs(gap), 6) DESC, slot)::INTEGER AS rank_no,
              slot, feature, category, gap
       FROM gaps QUALIFY rank_no <= 3""",
)

CLUSTER_DRIFT = build_query(
    assignment_ctes("complete"),
    assignment_ctes("complete_live"),
    """present AS (
        SELECT coalesce(started_at, received_at)::DATE AS traffic_date, cluster_no, count(*) AS n,
               avg(distance) AS live_distance
        FROM complete_live_assigned GROUP BY ALL)""",
    """past AS (
        SELECT cluster_no, count(*) / (SELECT count(*) FROM complete) AS share,
               avg(distance) AS history_distance
        FROM complete_assigned GROUP BY cluster_no)""",
    """grid AS (
        SELECT traffic_date, n_day, cluster_no
        FROM (SELECT traffic_date, sum(n) AS n_day FROM present GROUP BY ALL), model_centres
        WHERE model_name = '23')""",
    """SELECT traffic_date, cluster_no, coalesce(n, 0) AS n_live, n_live / n_day AS live_share,
              coalesce(share, 0) AS history_share, live_distance, history_distance
       FROM grid LEFT JOIN present USING (traffic_date, cluster_no)
       LEFT JOIN past USING (cluster_no)""",
)

SENSOR_DRIFT = build_query(
    assignment_ctes("complete"),
    assignment_ctes("complete_live"),
    *(
        f"""{table}_mix AS (
            SELECT sensor_id, cluster_no, count(*) AS n,
                   n / sum(n) OVER (PARTITION BY sensor_id) AS share
            FROM {table}_assigned GROUP BY sensor_id, cluster_no)"""
        for table in ("complete", "complete_live")
    ),
    """SELECT sensor_id, coalesce(sum(past.n), 0)::BIGINT AS n_history,
              coalesce(sum(present.n), 0)::BIGINT AS n_live,
              CASE WHEN n_history > 0 AND n_live > 0
                   THEN 1 - sum(least(coalesce(past.share, 0), coalesce(present.share, 0)))
              END AS moved_share
       FROM complete_mix past FULL JOIN complete_live_mix present USING (sensor_id, cluster_no)
       GROUP BY sensor_id""",
)

NEW_CLASS_DETECTION = build_query(
    assignment_ctes("examples"),
    assignment_ctes("complete_live"),
    cluster_names("examples_assigned"),
    """SELECT class_name, class_name NOT IN (SELECT class_name FROM examples) AS is_new,
              count(*) AS n_connections, count(*) FILTER (predicted_class != 'normal') AS n_flagged,
              n_flagged / n_connections AS flagged_share, avg(distance) AS mean_distance
       FROM complete_live_assigned JOIN cluster_names USING (cluster_no)
       JOIN latest_reviews USING (conn_id) GROUP BY class_name""",
)

FEATURE_DRIFT = f"""
WITH past AS ({build_query(fitted_slots_ctes("complete"), "FROM fitted_slots")}),
     present AS ({build_query(fitted_slots_ctes("complete_live"), "FROM fitted_slots")})
SELECT coalesce(past.feature, present.feature) AS feature,
       coalesce(past.category, present.category) AS category,
       coalesce(past.mean_value, 0) AS history_mean, coalesce(present.mean_value, 0) AS live_mean,
       (live_mean - history_mean) / nullif(past.std_dev, 0) AS shift
FROM past FULL JOIN present
    ON past.feature = present.feature AND past.category IS NOT DISTINCT FROM present.category
"""

ATTACK_EPISODES = build_query(
    *VERDICT_CTES,
    """alerts AS (
        SELECT *, seen_at - lag(seen_at) OVER (PARTITION BY sensor_id, predicted_class
                                               ORDER BY seen_at) AS pause
        FROM verdicts WHERE is_attack)""",
    """SELECT sensor_id, predicted_class, episode_no, min(seen_at) AS first_seen_at,
              max(seen_at) AS last_seen_at, count(*) AS n_connections, max(distance) AS max_distance
       FROM (SELECT *, 1 + count(*) FILTER (pause > INTERVAL 10 MINUTES) OVER (
                 PARTITION BY sensor_id, predicted_class ORDER BY seen_at) AS episode_no
             FROM alerts)
       GROUP BY ALL""",
)
