WITH words AS (
    SELECT doc_id, weight, lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS word
    FROM article_docs, LATERAL (VALUES
        (10, title), (5, body), (3, excerpt), (2, array_to_string(metadata.tags, ' '))
    ) AS fields (weight, text)
)
SELECT doc_id, sum(weight)::BIGINT AS score, list(DISTINCT word ORDER BY word) AS matched_terms
FROM words
WHERE word IN ('technology', 'innovation')
GROUP BY doc_id
