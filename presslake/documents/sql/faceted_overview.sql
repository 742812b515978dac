WITH recent AS (
    SELECT outlet.name AS source_name, category, metrics.views AS views,
           CASE WHEN views IS NULL OR views < 0 OR views >= 100000 THEN '100k+'
                WHEN views >= 50000 THEN '50000' WHEN views >= 30000 THEN '30000'
                WHEN views >= 20000 THEN '20000' WHEN views >= 10000 THEN '10000'
                WHEN views >= 5000 THEN '5000' ELSE '0' END AS bucket
    FROM article_docs
    WHERE metadata.is_active AND metadata.publish_date >= '2025-02-13'
)
SELECT CASE grouping(source_name, category, bucket)
           WHEN 3 THEN 'source' WHEN 5 THEN 'category' WHEN 1 THEN 'source_category'
           WHEN 6 THEN 'views_bucket' ELSE 'total' END AS facet,
       source_name, category, bucket, count(*) AS articles_count,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       round_even(total_views / articles_count, 0)::BIGINT AS avg_views
FROM recent
GROUP BY GROUPING SETS ((source_name), (category), (source_name, category), (bucket), ())
HAVING count(*) > 0
