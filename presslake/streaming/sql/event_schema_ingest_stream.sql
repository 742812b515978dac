WITH messages AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j FROM topic_messages
), typed AS (
    SELECT *,
           list_transform(
               ['$.timestamp', '$.payload.articleId', '$.payload.categoryId', '$.payload.sourceId',
                '$.payload.authorId', '$.payload.viewsCount', '$.payload.likesCount'],
               lambda path: CASE WHEN json_type(j, path) IN ('BIGINT', 'UBIGINT')
                                 THEN try_cast(j ->> path AS BIGINT) END) AS integers,
           list_transform(
               ['$.eventId', '$.eventType', '$.entityId', '$.source', '$.payload.title',
                '$.payload.categoryName', '$.payload.sourceName', '$.payload.publishDate',
                '$.metadata.correlationId', '$.version', '$.metadata.userId',
                '$.metadata.environment'],
               lambda path: CASE WHEN json_type(j, path) = 'VARCHAR' THEN j ->> path END) AS strings
    FROM messages
)
SELECT strings[1] AS event_id, strings[2] AS event_type, epoch_ms(integers[1]) AS event_time,
       integers[2] AS article_id, coalesce(strings[10], '1.0') AS version, strings[11] AS user_id,
       coalesce(strings[12], 'production') AS environment,
       coalesce(integers[6], 0) AS views_count, coalesce(integers[7], 0) AS likes_count
FROM typed
WHERE list_count(integers[1:5]) = 5 AND list_count(strings[1:9]) = 9
  AND integers[1] BETWEEN 0 AND 253402300799999
  AND event_type IN ('ArticlePublished', 'ArticleViewed', 'ArticleLiked', 'ArticleShared',
                     'ArticleDeleted')
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY appended_at, topic, partition_no, msg_offset) = 1
