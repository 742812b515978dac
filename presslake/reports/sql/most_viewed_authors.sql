SELECT author_id, first_name || ' ' || last_name AS author_name, count(*) AS articles_count,
       sum(views_count)::BIGINT AS total_views,
       round(100 * sum(views_count) / count(views_count)) / 100 AS avg_views,
       sum(likes_count)::BIGINT AS total_likes
FROM news JOIN authors USING (author_id)
GROUP BY ALL
ORDER BY total_views DESC NULLS LAST, author_id
LIMIT 15
