WITH articles AS (
    SELECT news_id, title, category_name AS category, coalesce(views_count, 0)::BIGINT AS views,
           strftime(publish_date, '%Y-%m-%dT%H:%M:%S') AS published_at
    FROM news LEFT JOIN categories USING (category_id)
)
SELECT news_id, 'article:' || news_id AS article_key, 'article:' || news_id || ':views' AS views_key,
       views, TIMESTAMP '2025-03-15 01:00:00' AS expires_at,
       json_object('id', news_id, 'title', title, 'category', category,
                   'published_at', published_at, 'views', views)::VARCHAR AS article_json,
       title, category, published_at
FROM articles
