SELECT email AS author_email, tag_name, 2 AS path_length, count(DISTINCT news_id) AS path_count
FROM authors JOIN news USING (author_id) JOIN news_tags USING (news_id) JOIN tags USING (tag_id)
WHERE email IS NOT NULL
GROUP BY email, tag_name
