WITH RECURSIVE threads AS (
    SELECT comment_id, comment_id AS root_comment_id, 0::BIGINT AS depth
    FROM news_comments
    WHERE parent_comment_id IS NULL
       OR parent_comment_id NOT IN (SELECT comment_id FROM news_comments)
    UNION ALL
    SELECT reply.comment_id, root_comment_id, depth + 1
    FROM threads JOIN news_comments reply ON reply.parent_comment_id = threads.comment_id
)
SELECT comment_id, root_comment_id, depth, thread_size
FROM news_comments
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_comment_id) AS thread_size FROM threads)
    USING (comment_id)
