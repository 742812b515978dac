WITH people AS (
    SELECT email, rating, first_name || ' ' || last_name AS name FROM authors
    QUALIFY author_id = max(author_id) OVER (PARTITION BY email)
)
SELECT source_name, count(*) AS articles_count, avg(views_count) AS avg_views,
       list(DISTINCT name ORDER BY name) AS author_names
FROM news JOIN sources USING (source_id) JOIN authors USING (author_id) JOIN people USING (email)
WHERE views_count > 15000 AND people.rating > 7 AND NOT isnan(people.rating)
GROUP BY source_name
ORDER BY avg_views DESC, source_name
LIMIT 5
