SELECT category_name, count(*) AS news_last_24h, sum(views_count)::BIGINT AS total_views,
       sum(likes_count)::BIGINT AS total_likes,
       round(10 * sum(views_count) / count(views_count)) / 10 AS avg_views,
       max(views_count) AS max_views
FROM news JOIN categories USING (category_id)
WHERE is_active AND publish_date >= '2025-03-14'
GROUP BY ALL
