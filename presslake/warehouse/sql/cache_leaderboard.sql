WITH articles AS (
    SELECT news_id, title, category_name AS category, coalesce(views_count, 0)::BIGINT AS views,
           strftime(publish_date, '%Y-%m-%dT%H:%M:%S') AS published_at
    FROM news LEFT JOIN categories USING (category_id)
)
SELECT row_number() OVER (ORDER BY views DESC, news_id)::INT AS place, news_id, views,
       json_object('id', news_id, 'title', title, 'category', category,
                   'published_at', published_at, 'views', views)::VARCHAR AS article_json
FROM articles
QUALIFY place <= 10
