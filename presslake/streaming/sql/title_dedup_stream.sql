WITH writes AS (
    SELECT DISTINCT write_id, doc_id, CASE WHEN json_valid(request) THEN request::JSON END AS j
    FROM doc_writes WHERE op = 'insert'
), titles AS (
    SELECT write_id, doc_id, j ->> '$.title' AS title
    FROM writes WHERE json_type(j, '$.title') = 'VARCHAR'
    UNION ALL SELECT NULL, doc_id, title FROM article_docs WHERE title IS NOT NULL
), hashed AS (
    SELECT write_id, doc_id,
           sha256(regexp_replace(lower(title), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
               AS title_hash
    FROM titles
)
SELECT *, CASE WHEN bool_or(write_id IS NULL) OVER w THEN 'stored_before'
               WHEN write_id > min(write_id) OVER w THEN 'seen_before'
               ELSE 'admitted' END AS outcome
FROM hashed
WINDOW w AS (PARTITION BY title_hash)
QUALIFY write_id IS NOT NULL
