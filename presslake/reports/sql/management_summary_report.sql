WITH recent AS (FROM news WHERE publish_date >= '2025-02-15')
SELECT count(*) AS total_articles, sum(views_count)::BIGINT AS total_views,
       sum(likes_count)::BIGINT AS total_likes, sum(shares_count)::BIGINT AS total_shares,
       round(10 * sum(hour(publish_date)) / count(*)) / 10 AS avg_publish_hour,
       round(10000 * sum(likes_count) / nullif(sum(views_count), 0)) / 100 AS engagement_rate,
       (SELECT category_name FROM recent JOIN categories USING (category_id)
        GROUP BY 1 ORDER BY sum(views_count) DESC NULLS LAST, 1 LIMIT 1) AS top_category,
       (SELECT source_name FROM recent JOIN sources USING (source_id)
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_source
FROM recent
