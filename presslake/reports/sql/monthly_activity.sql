SELECT year(publish_date)::INT AS publish_year, month(publish_date)::INT AS publish_month,
       count(*) AS articles_count, sum(views_count)::BIGINT AS monthly_views,
       avg(views_count) AS avg_views
FROM news
WHERE publish_date >= '2024-03-15'
GROUP BY ALL
