WITH people AS (
    SELECT email, first_name || ' ' || last_name AS author_name FROM authors
    QUALIFY author_id = max(author_id) OVER (PARTITION BY email)
)
SELECT email AS author_email, author_name, count(*) AS articles_count, avg(views_count) AS avg_views
FROM news JOIN authors USING (author_id) JOIN people USING (email)
GROUP BY ALL
ORDER BY articles_count DESC, avg_views DESC NULLS LAST, author_email
LIMIT 10
