WITH newest AS (
    FROM doc_changes
    WHERE operation_type = 'delete'
       OR (operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY change_id DESC) = 1
), documents AS (
    SELECT author, metrics, metadata FROM article_docs ANTI JOIN newest USING (doc_id)
    UNION ALL
    SELECT full_document.author, full_document.metrics, full_document.metadata
    FROM newest WHERE operation_type <> 'delete'
)
SELECT author.email AS author_email, author.first_name || ' ' || author.last_name AS author_name,
       count(*) AS articles_count, coalesce(sum(metrics.views), 0)::BIGINT AS total_views,
       coalesce(sum(metrics.likes), 0)::BIGINT AS total_likes,
       coalesce(sum(metrics.shares), 0)::BIGINT AS total_shares,
       coalesce(sum(metrics.comments_count), 0)::BIGINT AS total_comments,
       if(total_views > 0, round_even(100000 * total_likes / total_views, 0) / 1000, 0)
           AS engagement_rate,
       if(total_views > 0, round_even(100000 * total_shares / total_views, 0) / 1000, 0)
           AS virality_rate,
       round_even((4 * total_views + round(3000 * engagement_rate) + round(2000 * virality_rate)
                   + 100 * list_unique(flatten(list(metadata.tags)))) / 100, 0) / 100
           AS author_score
FROM documents
WHERE metadata.is_active AND metadata.publish_date >= '2024-01-01'
GROUP BY author_email, author_name
