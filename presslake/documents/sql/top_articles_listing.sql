WITH cards AS (
    SELECT doc_id, category, title, metrics.views, metrics.likes, metadata.publish_date,
           outlet.name AS source_name, author.first_name, author.last_name
    FROM article_docs WHERE metadata.is_active
)
SELECT 'all' AS listing, doc_id,
       row_number() OVER (ORDER BY views DESC NULLS LAST, doc_id)::INT AS place, * EXCLUDE (doc_id)
FROM cards QUALIFY place <= 10
UNION ALL
SELECT 'category', doc_id,
       row_number() OVER (PARTITION BY category ORDER BY views DESC NULLS LAST, doc_id)::INT
           AS place,
       * EXCLUDE (doc_id)
FROM cards WHERE category IS NOT NULL QUALIFY place <= 10
