WITH messages AS (
    SELECT appended_at, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
    FROM topic_messages WHERE topic IN ('news.views.events', 'news.reactions.events')
), counted AS (
    SELECT try_cast(j ->> '$.payload.articleId' AS BIGINT) AS article_id,
           j ->> '$.eventType' AS kind, appended_at
    FROM messages WHERE json_type(j, '$.payload.articleId') IN ('BIGINT', 'UBIGINT')
)
SELECT article_id, count(*) FILTER (kind = 'ArticleViewed') AS view_count,
       count(*) FILTER (kind = 'ArticleLiked') AS like_count, max(appended_at) AS updated_at
FROM counted
WHERE kind IN ('ArticleViewed', 'ArticleLiked') AND article_id <> 0
GROUP BY article_id
