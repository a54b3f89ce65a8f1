"""DuckDB equivalents of the corpus queries expressible in SQL, used as references in tests."""

NEAREST_EMBEDDINGS = """
with vectors as (
    select vec_id, [floor(64 * x::double) for x in embedding] as steps
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
), scored as (
    select q.vec_id as query_id, v.vec_id, list_dot_product(q.steps, v.steps)::bigint as score
    from vectors q join vectors v on q.vec_id != v.vec_id
    where q.vec_id % 20 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank,
    vec_id, score
from scored
qualify rank <= 20
"""

ARCHIVED_PAGES = """
with payloads as (
    select page_id, coalesce(html, '') as payload, sha1(payload) as hexadecimal,
        max(page_id) over (partition by coalesce(html, '')) as original_id
    from pages
)
select page_id, strlen(payload) as payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(hexadecimal, 1 + 5 * (i // 4), 5))::int >> (15 - 5 * (i % 4))) % 32
        ] for i in range(32)
    ], '') as payload_digest,
    if(page_id = original_id, 'response', 'revisit') as record_type,
    nullif(original_id, page_id) as refers_to
from payloads
"""
