SELECT news_id, publish_date, views_count,
       avg(views_count) OVER (ORDER BY publish_date, news_id ROWS 6 PRECEDING) AS moving_avg_7_rows,
       avg(views_count) OVER (ORDER BY epoch_us(publish_date) RANGE 604799999999 PRECEDING)
           AS moving_avg_7_days
FROM news
WHERE publish_date >= '2025-02-13'
