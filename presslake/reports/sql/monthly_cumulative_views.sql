SELECT year(publish_date)::INT AS publish_year, month(publish_date)::INT AS publish_month,
       count(*) AS articles_count, sum(views_count)::BIGINT AS monthly_views,
       avg(views_count) AS avg_views,
       (sum(sum(views_count)) OVER (ORDER BY publish_year, publish_month))::BIGINT
           AS cumulative_views
FROM news
GROUP BY publish_year, publish_month
