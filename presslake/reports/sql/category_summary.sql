SELECT category_id, category_name, count(*) AS articles_count,
       sum(views_count)::BIGINT AS total_views, avg(views_count) AS avg_views,
       max(views_count) AS max_views, sum(likes_count)::BIGINT AS total_likes
FROM news JOIN categories USING (category_id)
WHERE is_active
GROUP BY ALL
