WITH offending (checked_column, bad_value, violation) AS (
    SELECT 'news.url', url, 'repeated' FROM news QUALIFY count(*) OVER (PARTITION BY url) > 1
    UNION ALL
    SELECT 'authors.email', email, 'repeated'
    FROM authors QUALIFY count(*) OVER (PARTITION BY email) > 1
    UNION ALL
    SELECT 'tags.tag_name', tag_name, 'repeated'
    FROM tags QUALIFY count(*) OVER (PARTITION BY tag_name) > 1
    UNION ALL
    SELECT 'news.category_id', category_id::VARCHAR, 'orphan'
    FROM news ANTI JOIN categories USING (category_id)
    UNION ALL
    SELECT 'news.source_id', source_id::VARCHAR, 'orphan'
    FROM news ANTI JOIN sources USING (source_id)
    UNION ALL
    SELECT 'news.author_id', author_id::VARCHAR, 'orphan'
    FROM news ANTI JOIN authors USING (author_id)
    UNION ALL
    SELECT 'authors.source_id', source_id::VARCHAR, 'orphan'
    FROM authors ANTI JOIN sources USING (source_id)
    UNION ALL
    SELECT 'news_tags.news_id', news_id::VARCHAR, 'orphan'
    FROM news_tags ANTI JOIN news USING (news_id)
    UNION ALL
    SELECT 'news_tags.tag_id', tag_id::VARCHAR, 'orphan'
    FROM news_tags ANTI JOIN tags USING (tag_id)
    UNION ALL
    SELECT 'news_comments.news_id', news_id::VARCHAR, 'orphan'
    FROM news_comments ANTI JOIN news USING (news_id)
    UNION ALL
    SELECT 'news_comments.parent_comment_id', parent_comment_id::VARCHAR, 'orphan'
    FROM news_comments WHERE parent_comment_id NOT IN (SELECT comment_id FROM news_comments)
    UNION ALL
    SELECT 'tuning_steps.status', status, 'not_allowed'
    FROM tuning_steps WHERE status NOT IN ('started', 'completed', 'failed')
)
SELECT *, count(*) AS row_count FROM offending WHERE bad_value IS NOT NULL GROUP BY ALL
