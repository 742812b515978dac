WITH messages AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j FROM topic_messages
), log AS (
    SELECT j ->> 'eventId' AS event_id, j ->> 'eventType' AS kind, appended_at,
           try_cast(j ->> '$.payload.articleId' AS BIGINT) AS news_id,
           CASE WHEN json_type(j, '$.payload.title') = 'VARCHAR' THEN j ->> '$.payload.title'
                ELSE 'Unknown' END AS title,
           row_number() OVER (ORDER BY appended_at, topic, partition_no, msg_offset) AS arrival
    FROM messages
    WHERE json_type(j, '$.eventId') = 'VARCHAR' AND news_id IS NOT NULL
      AND json_type(j, '$.payload.articleId') IN ('BIGINT', 'UBIGINT')
      AND kind IN ('ArticlePublished', 'ArticleViewed', 'ArticleLiked', 'ArticleShared',
                   'ArticleDeleted')
), firsts AS (
    FROM log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
), insertions AS (
    FROM firsts ANTI JOIN news USING (news_id)
    WHERE kind = 'ArticlePublished'
    QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY arrival) = 1
), articles AS (
    SELECT news_id, title, views_count, likes_count, shares_count, is_active, updated_at FROM news
    UNION ALL SELECT news_id, title, 0, 0, 0, true, NULL FROM insertions
), applied AS (
    SELECT news_id, max(appended_at) AS latest, count_if(kind = 'ArticleViewed') AS views,
           count_if(kind = 'ArticleLiked') AS likes, count_if(kind = 'ArticleShared') AS shares,
           bool_or(kind = 'ArticleDeleted') AS deleted
    FROM (FROM insertions UNION ALL FROM firsts WHERE kind <> 'ArticlePublished')
    GROUP BY news_id
)
SELECT news_id, title,
       if(views > 0, coalesce(views_count, 0) + views, views_count)::BIGINT AS views_count,
       if(likes > 0, coalesce(likes_count, 0) + likes, likes_count)::BIGINT AS likes_count,
       if(shares > 0, coalesce(shares_count, 0) + shares, shares_count)::BIGINT AS shares_count,
       if(deleted, false, is_active) AS is_active, coalesce(latest, updated_at) AS updated_at
FROM articles LEFT JOIN applied USING (news_id)
