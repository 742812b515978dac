SELECT source_id, source_name, country, count(*) AS total_news,
       sum(views_count)::BIGINT AS total_views, sum(likes_count)::BIGINT AS total_likes,
       round(10 * sum(views_count) / count(views_count)) / 10 AS avg_views_per_news,
       round(100000 * sum(likes_count) / nullif(sum(views_count), 0)) / 1000 AS engagement_rate
FROM news JOIN sources USING (source_id)
WHERE publish_date >= '2024-03-15'
GROUP BY ALL
HAVING count(*) >= 10
ORDER BY engagement_rate DESC NULLS LAST, source_id
LIMIT 15
