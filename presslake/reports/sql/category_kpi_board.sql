WITH recent AS (FROM news WHERE publish_date >= '2024-12-15')
SELECT category_name, count(*) AS total_articles, sum(views_count)::BIGINT AS total_views,
       sum(likes_count)::BIGINT AS total_likes, sum(shares_count)::BIGINT AS total_shares,
       round(10 * sum(views_count) / count(views_count)) / 10 AS avg_views_per_article,
       round(1000 * sum(views_count) / (SELECT nullif(sum(views_count), 0) FROM recent)) / 10
           AS views_market_share,
       round(10000 * sum(likes_count) / nullif(sum(views_count), 0)) / 100 AS engagement_rate
FROM recent JOIN categories USING (category_id)
GROUP BY category_name
