WITH writes AS (
    SELECT DISTINCT write_id, doc_id, CASE WHEN json_valid(request) THEN request::JSON END AS j
    FROM doc_writes WHERE op = 'insert'
), facts AS (
    SELECT write_id, doc_id,
           if(json_type(j, '$.content_hash') = 'VARCHAR', j ->> '$.content_hash', NULL) AS hash,
           coalesce(json_type(j, '$.title') = 'VARCHAR'
               AND (j ->> '$.category') IN ('politics', 'sports', 'technology', 'entertainment',
                                            'business', 'health', 'science')
               AND json_type(j, '$.metrics.views') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND try_cast(j ->> '$.metrics.views' AS DOUBLE) >= 0, false) AS valid
    FROM writes
), screened AS (
    SELECT *, CASE
        WHEN NOT valid THEN 'invalid'
        WHEN doc_id IN (SELECT doc_id FROM article_docs) OR EXISTS (
            FROM facts earlier
            WHERE earlier.valid AND earlier.doc_id = f.doc_id AND earlier.write_id < f.write_id
        ) THEN 'id_taken'
        WHEN hash IN (SELECT content_hash FROM article_docs) THEN 'known_hash' END AS refusal
    FROM facts f
), held AS (
    SELECT *, CASE
        WHEN refusal = 'known_hash'
            THEN (SELECT min(doc_id) FROM article_docs WHERE content_hash = s.hash)
        WHEN refusal IS NULL THEN (
            SELECT arg_min(doc_id, write_id) FROM screened earlier
            WHERE earlier.refusal IS NULL AND earlier.hash = s.hash AND earlier.write_id < s.write_id
        ) END AS holder_doc_id
    FROM screened s
)
SELECT write_id, doc_id,
       coalesce(refusal, if(holder_doc_id IS NULL, 'inserted', 'repeated_hash')) AS outcome,
       holder_doc_id
FROM held
