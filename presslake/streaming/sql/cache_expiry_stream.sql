WITH messages AS (
    SELECT appended_at, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
    FROM topic_messages
), writes AS (
    SELECT 'article:' || (j ->> '$.entityId') AS cache_key, appended_at,
           appended_at - lag(appended_at) OVER (PARTITION BY cache_key ORDER BY appended_at) AS gap
    FROM messages
    WHERE (j ->> '$.eventType') IN ('ArticlePublished', 'ArticleViewed')
      AND json_type(j, '$.entityId') = 'VARCHAR'
), stays AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 3600 SECONDS)
                  OVER (PARTITION BY cache_key ORDER BY appended_at) AS stay
    FROM writes
)
SELECT cache_key, min(appended_at) AS cached_at,
       max(appended_at) + INTERVAL 3600 SECONDS AS expires_at, count(*) AS write_count
FROM stays
GROUP BY cache_key, stay
