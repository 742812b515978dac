WITH texts AS (
    SELECT doc_id, weight, unnest(entries) AS text
    FROM article_docs, LATERAL (VALUES
        (10, [title]), (5, seo.keywords), (3, metadata.tags), (1, [body])
    ) AS fields (weight, entries)
), words AS (
    SELECT doc_id, weight, lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS word FROM texts
), scoring AS (
    SELECT 'phrase' AS search_name, * FROM words
    WHERE word IN ('revolutionary', 'technology') AND doc_id IN (
        SELECT doc_id FROM texts WHERE contains(lower(text), 'revolutionary technology'))
    UNION ALL
    SELECT 'exclusion', * FROM words
    WHERE word = 'technology' AND doc_id NOT IN (SELECT doc_id FROM words WHERE word = 'politics')
    UNION ALL
    SELECT 'tagged', * FROM words
    WHERE word IN ('sports', 'football') AND doc_id IN (
        SELECT doc_id FROM article_docs WHERE list_has_any(metadata.tags, ['sports', 'football']))
)
SELECT search_name, doc_id, title, category, sum(weight)::BIGINT AS score
FROM scoring JOIN article_docs USING (doc_id)
GROUP BY ALL
