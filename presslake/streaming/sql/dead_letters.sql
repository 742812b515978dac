-- Without failed_at, which is the time at which the job ran.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j FROM topic_messages
), judged AS (
    SELECT 'notifications-group' AS consumer_group, *, CASE
        WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN (j ->> '$.eventType') = 'ArticlePublished'
         AND json_type(j, '$.payload') NOT IN ('OBJECT', 'NULL') THEN 'bad_payload'
    END AS error_kind
    FROM messages
    WHERE topic IN ('news.articles.events', 'news.views.events', 'news.reactions.events')
    UNION ALL
    SELECT 'analytics-group', *, CASE
        WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_type(j, '$.payload.articleId') IN ('BIGINT', 'UBIGINT')
         AND try_cast(j ->> '$.payload.articleId' AS BIGINT) IS NOT NULL THEN NULL
        WHEN (j ->> '$.eventType') IN ('ArticleViewed', 'ArticleLiked')
         AND json_type(j, '$.payload.articleId') <> 'NULL' THEN 'bad_article_id'
    END
    FROM messages WHERE topic IN ('news.views.events', 'news.reactions.events')
)
SELECT consumer_group, topic AS original_topic, partition_no, msg_offset, msg_key AS original_key,
       coalesce(nullif(msg_key, ''), 'unknown') AS letter_key, msg_value AS message, error_kind
FROM judged
WHERE error_kind IS NOT NULL
