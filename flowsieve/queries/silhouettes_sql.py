"""DuckDB SQL equivalents of the queries in :mod:`flowsieve.queries.silhouettes`."""

from flowsieve.queries.common_sql import (
    assignment_ctes,
    assignment_per_model_ctes,
    fitted_slots_ctes,
    silhouettes,
    build_query,
    vectors,
)

SILHOUETTE_PER_CONNECTION = build_query(
    assignment_ctes("complete"),
    silhouettes("scored", "complete_assigned"),
    "SELECT conn_id, own AS cluster_no, silhouette, neighbour AS neighbour_cluster FROM scored",
)

SILHOUETTE_BY_CLUSTER = build_query(
    assignment_ctes("complete"),
    silhouettes("scored", "complete_assigned"),
    """SELECT own AS cluster_no, count(*) AS n_rows, avg(silhouette) AS mean_silhouette,
              min(silhouette) AS min_silhouette, max(silhouette) AS max_silhouette,
              count(*) FILTER (silhouette < 0) AS n_negative
       FROM scored GROUP BY own""",
)

SILHOUETTE_BY_MEASURE = build_query(
    assignment_per_model_ctes("complete"),
    "with_length AS (SELECT *, sqrt(list_dot_product(v, v)) AS length FROM each_assigned)",
    silhouettes("plain", "each_assigned", "model_name"),
    silhouettes(
        "angular",
        "with_length",
        "model_name",
        v="list_transform(v, lambda entry: entry / length)",
    ),
    """SELECT scope AS model_name, count(*) AS n_rows, count(DISTINCT own) AS n_occupied,
              avg(plain.silhouette) AS euclidean_silhouette,
              avg(angular.silhouette) AS cosine_silhouette
       FROM plain JOIN angular USING (conn_id, scope, own) GROUP BY scope""",
)

SILHOUETTE_OF_CLASSES = build_query(
    fitted_slots_ctes("examples"),
    vectors("examples", "fitted_slots"),
    silhouettes("scored", "examples_vectors", group="class_name"),
    """SELECT own AS class_name, count(*) AS n_rows, avg(silhouette) AS mean_silhouette,
              count(*) FILTER (silhouette < 0) AS n_negative
       FROM scored GROUP BY own""",
)
