WITH linked AS (
    SELECT doc_id, metrics, (
        SELECT coalesce(list(comment_id ORDER BY comment_id), [])
        FROM news_comments WHERE article_title = title
    ) AS comment_ids
    FROM article_docs
)
SELECT doc_id, len(comment_ids) AS comments_count, comment_ids,
       round(10000 * (metrics.likes + len(comment_ids)) / nullif(metrics.views, 0)) / 100
           AS engagement_rate
FROM linked
