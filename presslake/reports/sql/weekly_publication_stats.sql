SELECT year(publish_date)::INT AS publish_year, week(publish_date)::INT AS publish_week,
       count(*) AS articles_count, sum(views_count)::BIGINT AS weekly_views,
       round(100 * sum(views_count) / count(views_count)) / 100 AS avg_views_per_article
FROM news
WHERE publish_date >= '2024-12-15'
GROUP BY ALL
