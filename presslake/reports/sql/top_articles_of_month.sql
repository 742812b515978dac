SELECT news_id, title, category_name, source_name, publish_date, views_count, likes_count,
       shares_count, round(10000 * likes_count::BIGINT / views_count) / 100 AS engagement_rate
FROM news JOIN categories USING (category_id) JOIN sources USING (source_id)
WHERE publish_date >= '2025-02-15' AND views_count > 1000
ORDER BY views_count DESC, news_id
LIMIT 10
