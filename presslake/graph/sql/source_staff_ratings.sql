WITH people AS (
    FROM authors WHERE email IS NOT NULL
    QUALIFY author_id = max(author_id) OVER (PARTITION BY email)
)
SELECT source_name, count(*) AS authors_count, avg(rating) FILTER (isfinite(rating)) AS avg_rating
FROM people JOIN sources USING (source_id)
GROUP BY source_name
ORDER BY round(avg_rating, 9) DESC NULLS LAST, source_name
LIMIT 5
