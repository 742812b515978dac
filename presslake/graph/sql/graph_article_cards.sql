WITH people AS (
    SELECT email, first_name || ' ' || last_name AS author_name FROM authors
    QUALIFY author_id = max(author_id) OVER (PARTITION BY email)
)
SELECT news_id, title, views_count, category_name, source_name, author_name,
       list_sort(list_distinct(list(tag_name))) AS tags
FROM news
JOIN categories USING (category_id)
JOIN sources USING (source_id)
JOIN authors USING (author_id)
JOIN people USING (email)
LEFT JOIN news_tags USING (news_id)
LEFT JOIN tags USING (tag_id)
GROUP BY ALL
ORDER BY views_count DESC NULLS LAST, news_id
LIMIT 10
