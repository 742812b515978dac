WITH words AS (
    SELECT doc_id, weight, lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS word
    FROM article_docs, LATERAL (VALUES
        (10, title), (5, body), (3, excerpt), (2, array_to_string(metadata.tags, ' '))
    ) AS fields (weight, text)
), hits AS (
    SELECT doc_id, sum(weight)::BIGINT AS score FROM words WHERE word = 'technology' GROUP BY doc_id
)
SELECT row_number() OVER (ORDER BY metrics.views DESC NULLS LAST, doc_id) AS place, doc_id, title,
       category, metrics.views, score, body[1:200] AS snippet, count(*) OVER () AS total_hits,
       (count(*) OVER () + 9) // 10 AS total_pages
FROM hits JOIN article_docs USING (doc_id)
WHERE metadata.is_active
QUALIFY place BETWEEN 11 AND 20
