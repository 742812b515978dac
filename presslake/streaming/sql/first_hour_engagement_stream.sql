WITH messages AS (
    SELECT appended_at, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
    FROM topic_messages
), log AS (
    SELECT try_cast(j ->> '$.payload.articleId' AS BIGINT) AS article_id, appended_at,
           j ->> '$.eventType' AS kind,
           if(json_type(j, '$.eventId') = 'VARCHAR', j ->> '$.eventId', NULL) AS event_id
    FROM messages WHERE json_type(j, '$.payload.articleId') IN ('BIGINT', 'UBIGINT')
), published AS (
    SELECT article_id, min(appended_at) AS published_at
    FROM log WHERE kind = 'ArticlePublished' AND article_id IS NOT NULL GROUP BY article_id
)
SELECT published.article_id, published_at,
       count(DISTINCT event_id) FILTER (kind = 'ArticleViewed') AS first_hour_views,
       count(DISTINCT event_id) FILTER (kind = 'ArticleLiked') AS first_hour_likes
FROM published JOIN log
  ON log.article_id = published.article_id
 AND appended_at >= published_at AND appended_at < published_at + INTERVAL 3600 SECONDS
GROUP BY ALL
