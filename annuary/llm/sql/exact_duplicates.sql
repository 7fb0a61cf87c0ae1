WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256
FROM digests WINDOW equals AS (PARTITION BY text_sha256)
