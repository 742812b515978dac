WITH placed AS (
    SELECT news_id, CASE WHEN publish_date < '2025-01-01' THEN strftime(publish_date, 'news_%Y_%m')
                         ELSE 'news_future' END AS partition_name
    FROM news
), months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(publish_date)), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH
    )) AS month
    FROM news
), partitions AS (
    SELECT strftime(month, 'news_%Y_%m') AS partition_name FROM months
    UNION ALL SELECT 'news_future'
)
SELECT partition_name, count(news_id) AS row_count,
       round(10000 * count(news_id) / (SELECT nullif(count(*), 0) FROM news)) / 100
           AS percent_of_total
FROM partitions LEFT JOIN placed USING (partition_name)
GROUP BY partition_name
