SELECT news_id, title, publish_date, first_name || ' ' || last_name AS author_name, category_name
FROM news JOIN categories USING (category_id) JOIN authors USING (author_id)
WHERE publish_date >= '2025-02-15'
ORDER BY publish_date DESC, news_id
LIMIT 10
