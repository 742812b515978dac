SELECT news_id, title, publish_date, category_name,
       string_agg(DISTINCT tag_name, ', ' ORDER BY tag_name) AS tag_list
FROM news
JOIN categories USING (category_id)
JOIN news_tags USING (news_id)
JOIN tags USING (tag_id)
GROUP BY ALL
ORDER BY publish_date DESC, news_id
LIMIT 15
