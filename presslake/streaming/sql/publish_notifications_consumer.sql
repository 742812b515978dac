WITH messages AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
    FROM topic_messages
    WHERE topic IN ('news.articles.events', 'news.views.events', 'news.reactions.events')
)
SELECT topic, partition_no, msg_offset,
       if(json_type(j, '$.entityId') = 'VARCHAR', j ->> '$.entityId', '?') AS article_key,
       if(json_type(j, '$.payload.title') = 'VARCHAR', j ->> '$.payload.title', 'Unknown') AS title,
       if(json_type(j, '$.payload.sourceName') = 'VARCHAR', j ->> '$.payload.sourceName', 'Unknown')
           AS source_name
FROM messages
WHERE (j ->> '$.eventType') = 'ArticlePublished'
  AND coalesce(json_type(j, '$.payload'), 'NULL') IN ('OBJECT', 'NULL')
