WITH recent AS (FROM news WHERE publish_date >= '2025-03-08')
SELECT source_id, source_name, count(*) AS weekly_articles,
       sum(views_count)::BIGINT AS weekly_views,
       round(10 * sum(views_count) / count(views_count)) / 10 AS avg_views_per_article,
       round(100000 * sum(likes_count) / nullif(sum(views_count), 0)) / 1000 AS engagement_rate,
       round(10000 * count(*) / (SELECT count(*) FROM recent)) / 100 AS market_share_percent
FROM recent JOIN sources USING (source_id)
GROUP BY source_id, source_name
