SELECT news_id, title, publish_date, category_name, source_name,
       first_name || ' ' || last_name AS author_name,
       string_agg(DISTINCT tag_name, ', ' ORDER BY tag_name) AS tag_list
FROM news
JOIN categories USING (category_id)
JOIN sources USING (source_id)
LEFT JOIN authors USING (author_id)
LEFT JOIN news_tags USING (news_id)
LEFT JOIN tags USING (tag_id)
WHERE is_active
GROUP BY ALL
ORDER BY publish_date DESC, news_id
LIMIT 15
