WITH usage AS (
    SELECT DISTINCT email, tag_name
    FROM authors JOIN news USING (author_id) JOIN news_tags USING (news_id) JOIN tags USING (tag_id)
)
SELECT one.email AS author1, other.email AS author2, count(*) AS common_tags
FROM usage one JOIN usage other USING (tag_name)
WHERE one.email <> other.email
GROUP BY ALL
ORDER BY common_tags DESC, author1, author2
LIMIT 10
