SELECT c.category_id, category_name, count(news_id) AS articles_count,
       sum(views_count)::BIGINT AS total_views,
       round(100 * sum(views_count) / count(views_count)) / 100 AS avg_views
FROM categories c
LEFT JOIN news n ON n.category_id = c.category_id AND publish_date >= '2025-02-15'
GROUP BY ALL
