SELECT hour(publish_date)::INT AS hour_of_day, count(*) AS news_count,
       round(10 * sum(views_count) / count(views_count)) / 10 AS avg_views,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS percent_of_total
FROM news
WHERE publish_date >= '2024-09-15'
GROUP BY hour_of_day
