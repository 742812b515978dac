SELECT news_id, title, publish_date, views_count, likes_count, category_name, source_name,
       first_name || ' ' || last_name AS author_name,
       (SELECT string_agg(DISTINCT tag_name, ', ' ORDER BY tag_name)
        FROM news_tags l JOIN tags USING (tag_id) WHERE l.news_id = n.news_id) AS tag_list,
       (SELECT count(*) FROM news_comments c WHERE c.news_id = n.news_id) AS comments_count,
       (SELECT avg(length(c.body)) FROM news_comments c WHERE c.news_id = n.news_id)
           AS avg_comment_length
FROM news n
JOIN categories USING (category_id)
JOIN sources USING (source_id)
JOIN authors USING (author_id)
WHERE publish_date BETWEEN '2023-01-01' AND '2025-03-15'
  AND news_id IN (SELECT news_id FROM news_comments)
ORDER BY views_count DESC NULLS LAST, news_id
LIMIT 10
