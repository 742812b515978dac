SELECT news_id, title, publish_date, views_count, likes_count,
       (SELECT category_name FROM categories c WHERE c.category_id = n.category_id) AS category_name
FROM news n
WHERE is_active
ORDER BY views_count DESC NULLS LAST, news_id
LIMIT 10
