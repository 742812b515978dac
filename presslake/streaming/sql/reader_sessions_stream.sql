WITH messages AS (
    SELECT CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
    FROM topic_messages WHERE topic IN ('news.views.events', 'news.reactions.events')
), log AS (
    SELECT j ->> '$.metadata.userId' AS user_id, j ->> '$.eventType' AS kind,
           try_cast(j ->> '$.timestamp' AS BIGINT) AS millis,
           CASE WHEN json_type(j, '$.payload.articleId') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(j ->> '$.payload.articleId' AS BIGINT) END AS article_id
    FROM messages
    WHERE json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.metadata.userId') = 'VARCHAR'
), paused AS (
    SELECT *, millis - lag(millis) OVER (PARTITION BY user_id ORDER BY millis) AS pause
    FROM log
    WHERE kind IN ('ArticleViewed', 'ArticleLiked', 'ArticleShared')
      AND millis BETWEEN 0 AND 253402300799999
), visits AS (
    SELECT *, count(CASE WHEN pause >= 1800000 THEN 1 END)
                  OVER (PARTITION BY user_id ORDER BY millis) AS visit
    FROM paused
)
SELECT user_id, epoch_ms(min(millis)) AS session_start, epoch_ms(max(millis)) AS session_end,
       count(*) FILTER (kind = 'ArticleViewed') AS views,
       count(*) FILTER (kind = 'ArticleLiked') AS likes,
       count(*) FILTER (kind = 'ArticleShared') AS shares,
       count(DISTINCT article_id) FILTER (kind = 'ArticleViewed') AS articles_read
FROM visits
GROUP BY user_id, visit
