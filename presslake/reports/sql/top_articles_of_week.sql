SELECT news_id, title, publish_date, views_count, category_name
FROM news JOIN categories USING (category_id)
WHERE publish_date >= '2025-03-08'
ORDER BY views_count DESC NULLS LAST, news_id
LIMIT 20
