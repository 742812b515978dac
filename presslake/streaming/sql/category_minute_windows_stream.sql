WITH messages AS (
    SELECT CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
    FROM topic_messages WHERE topic = 'news.views.events'
), views AS (
    SELECT coalesce(CASE WHEN json_type(j, '$.payload.categoryId') IN ('BIGINT', 'UBIGINT')
                         THEN try_cast(j ->> '$.payload.categoryId' AS BIGINT) END, 0)
               AS category_id,
           try_cast(j ->> '$.timestamp' AS BIGINT) AS millis
    FROM messages WHERE json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
)
SELECT category_id, date_trunc('minute', epoch_ms(millis)) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       CASE category_id WHEN 1 THEN 'politics' WHEN 2 THEN 'sports' WHEN 3 THEN 'technology'
           WHEN 4 THEN 'entertainment' WHEN 5 THEN 'business' WHEN 6 THEN 'health'
           WHEN 7 THEN 'science' ELSE 'unknown' END AS category_name,
       count(*) AS window_count
FROM views
WHERE millis BETWEEN 0 AND 253402300799999
GROUP BY category_id, window_start
