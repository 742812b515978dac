SELECT source_id, source_name, country, count(*) AS articles_count,
       sum(views_count)::BIGINT AS total_views,
       round(100 * sum(views_count) / count(views_count)) / 100 AS avg_views,
       round(10000 * sum(likes_count) / nullif(sum(views_count), 0)) / 100 AS engagement_rate
FROM news JOIN sources USING (source_id)
GROUP BY ALL
HAVING count(*) > 10
