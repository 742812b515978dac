WITH words AS (
    SELECT doc_id, title, category, weight,
           lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS word
    FROM article_docs, LATERAL (VALUES
        (10, title), (5, array_to_string(seo.keywords, ' ')),
        (3, array_to_string(metadata.tags, ' ')), (1, body)
    ) AS fields (weight, text)
)
SELECT row_number() OVER (ORDER BY sum(weight) DESC, doc_id)::INT AS place, doc_id, title, category,
       sum(weight)::BIGINT AS score
FROM words
WHERE word IN ('technology', 'ai', 'breakthrough')
GROUP BY doc_id, title, category
QUALIFY place <= 3
