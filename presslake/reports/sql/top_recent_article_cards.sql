SELECT news_id, title, publish_date, views_count, category_name, source_name,
       first_name || ' ' || last_name AS author_name,
       string_agg(DISTINCT tag_name, ', ' ORDER BY tag_name) AS tag_list
FROM news
JOIN categories USING (category_id)
JOIN sources USING (source_id)
JOIN authors USING (author_id)
LEFT JOIN news_tags USING (news_id)
LEFT JOIN tags USING (tag_id)
WHERE publish_date >= '2025-02-13'
GROUP BY ALL
ORDER BY views_count DESC NULLS LAST, news_id
LIMIT 10
