SELECT news_id, title, category_name, source_name, publish_date
FROM news JOIN categories USING (category_id) JOIN sources USING (source_id)
ORDER BY publish_date DESC, news_id
LIMIT 15
