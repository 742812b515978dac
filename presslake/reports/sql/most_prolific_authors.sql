SELECT author_id, first_name || ' ' || last_name AS author_name,
       count(news_id) AS articles_count, avg(views_count) AS avg_views
FROM authors LEFT JOIN news USING (author_id)
GROUP BY ALL
ORDER BY articles_count DESC, author_id
LIMIT 10
