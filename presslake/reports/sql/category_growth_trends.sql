WITH months AS (
    SELECT category_name, strftime(publish_date, '%Y-%m') AS publish_month,
           count(*) AS news_count, sum(views_count)::BIGINT AS total_views
    FROM news JOIN categories USING (category_id)
    WHERE publish_date >= '2024-09-15'
    GROUP BY ALL
)
SELECT *,
       round(1000 * (news_count - lag(news_count) OVER w) / lag(news_count) OVER w) / 10
           AS news_growth_percent,
       round(1000 * (total_views - lag(total_views) OVER w) / nullif(lag(total_views) OVER w, 0))
           / 10 AS views_growth_percent
FROM months
WINDOW w AS (PARTITION BY category_name ORDER BY publish_month)
