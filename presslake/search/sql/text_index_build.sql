WITH words AS (
    SELECT lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS term, doc_id, field, weight
    FROM article_docs, LATERAL (VALUES
        ('title', 10, title), ('body', 5, body), ('excerpt', 3, excerpt),
        ('tags', 2, array_to_string(metadata.tags, ' '))
    ) AS fields (field, weight, text)
)
SELECT *, count(*) AS occurrences FROM words GROUP BY ALL
