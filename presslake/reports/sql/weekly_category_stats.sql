SELECT date_trunc('week', publish_date)::DATE AS week_start, category_name, count(*) AS news_count,
       sum(views_count)::BIGINT AS total_views, avg(views_count) AS avg_views,
       sum(likes_count)::BIGINT AS total_likes, sum(shares_count)::BIGINT AS total_shares
FROM news JOIN categories USING (category_id)
WHERE publish_date >= '2024-12-15'
GROUP BY ALL
