WITH documents AS (
    SELECT doc_id, category, metrics.views, metadata.is_active, author.email,
           author.first_name || ' ' || author.last_name AS name, metadata.publish_date::DATE AS day
    FROM article_docs
)
SELECT 'author_category_mart' AS mart_name, count(DISTINCT (name, category)) AS row_count,
       count(*) AS articles_count, coalesce(sum(views), 0)::BIGINT AS total_views
FROM documents WHERE is_active
UNION ALL
SELECT 'author_category_day_mart',
       count(DISTINCT (day, coalesce(name, 'Author_' || doc_id), coalesce(category, 'general'))),
       count(*), coalesce(sum(views), 0)::BIGINT
FROM documents WHERE is_active AND day >= '2023-01-01' AND views > 0
UNION ALL
SELECT 'author_day_mart', count(DISTINCT (email, name, day)), count(*),
       coalesce(sum(views), 0)::BIGINT
FROM documents WHERE day >= '2025-02-13'
UNION ALL
SELECT 'daily_category_mart', count(DISTINCT (day, category)), count(*),
       coalesce(sum(views), 0)::BIGINT
FROM documents WHERE is_active AND day >= '2024-01-01'
