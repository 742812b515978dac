SELECT news_id, publish_date, title,
       CASE WHEN publish_date < '2025-01-01' THEN strftime(publish_date, 'news_%Y_%m')
            ELSE 'news_future' END AS partition_before,
       strftime(publish_date, 'news_%Y_%m') AS partition_after
FROM news
