WITH messages AS (
    SELECT CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
    FROM topic_messages WHERE topic = 'news.reactions.events'
)
SELECT if(json_type(j, '$.entityId') = 'VARCHAR', j ->> '$.entityId', 'unknown') AS article_key,
       count(*) AS total_likes
FROM messages
WHERE json_type(j) = 'OBJECT'
GROUP BY article_key
