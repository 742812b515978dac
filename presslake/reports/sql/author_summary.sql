SELECT author_id, first_name || ' ' || last_name AS author_name, count(*) AS articles_count,
       sum(views_count)::BIGINT AS total_views, avg(views_count) AS avg_views,
       max(views_count) AS max_views, sum(likes_count)::BIGINT AS total_likes
FROM news JOIN authors USING (author_id)
GROUP BY ALL
HAVING count(*) > 10
