WITH active AS (
    FROM article_docs WHERE metadata.is_active
), figures (check_name, observed) AS (
    SELECT 'size', (SELECT count(*) FROM article_docs) + (SELECT count(*) FROM news_comments)
                   + (SELECT count(*) FROM categories)
    UNION ALL SELECT 'missing_title_hashes', count(*) FROM article_docs WHERE title_hash IS NULL
    UNION ALL SELECT 'repeated_title_hashes', count(title_hash)
              FROM (SELECT title_hash FROM article_docs GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'categories', count(*) FROM categories
    UNION ALL SELECT 'active_articles', count(*) FROM active
    UNION ALL SELECT 'authors', count(DISTINCT author.email) FROM article_docs
    UNION ALL SELECT 'tags', count(DISTINCT tag)
              FROM (SELECT unnest(metadata.tags) AS tag FROM active)
    UNION ALL SELECT 'filter', count(*) FROM article_docs
              WHERE category IN ('technology', 'science') AND metrics.views > 10
    UNION ALL SELECT 'daily_mart', count(*)
              FROM (SELECT DISTINCT metadata.publish_date::DATE, category
                    FROM active WHERE metadata.publish_date >= '2024-01-01')
    UNION ALL SELECT 'text_search', count(*) FROM article_docs
              WHERE list_contains(regexp_extract_all(
                  lower(concat_ws(' ', title, body, array_to_string(metadata.tags, ' '))),
                  '[\pL\pN]+'), 'technology')
)
SELECT *, CASE WHEN check_name = 'size' THEN observed >= 500
               WHEN check_name LIKE '%title_hashes' THEN observed = 0
               ELSE observed > 0 END AS passed
FROM figures
