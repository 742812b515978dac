WITH messages AS (
    SELECT CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
    FROM topic_messages WHERE topic = 'news.views.events'
), totals AS (
    SELECT if(json_type(j, '$.entityId') = 'VARCHAR', j ->> '$.entityId', 'unknown') AS article_key,
           count(*) AS total_views
    FROM messages WHERE json_type(j) = 'OBJECT' GROUP BY article_key
)
SELECT row_number() OVER (ORDER BY total_views DESC, article_key)::INT AS place, *,
       count(*) OVER () AS tracked_articles
FROM totals
QUALIFY place <= 3
