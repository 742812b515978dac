SELECT email AS author_email, tag_name, count(DISTINCT news_id) AS own_articles,
       count(*) OVER (PARTITION BY tag_name) - 1 AS linked_authors
FROM authors JOIN news USING (author_id) JOIN news_tags USING (news_id) JOIN tags USING (tag_id)
WHERE email IS NOT NULL
GROUP BY email, tag_name
QUALIFY linked_authors > 0
