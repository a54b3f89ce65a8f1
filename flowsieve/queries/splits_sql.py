"""DuckDB SQL equivalents of the deterministic queries in :mod:`flowsieve.queries.splits`."""

from flowsieve.queries.common_sql import BUCKET, DIGEST, build_query

SPLIT_BY_HASH = build_query(
    f"SELECT conn_id, class_name, {BUCKET} AS bucket_no, split FROM classed"
)

SPLIT_STRATIFIED_EXACT = build_query(f"""SELECT conn_id, class_name,
               if(row_number() OVER (PARTITION BY class_name ORDER BY {DIGEST}, conn_id)
                  <= 9 * count(*) OVER (PARTITION BY class_name) // 10, 'train', 'test') AS split
        FROM classed""")
