SELECT comment_id, news_id, title, user_name, c.body, c.created_at
FROM news_comments c JOIN news USING (news_id)
WHERE is_approved
ORDER BY c.created_at DESC NULLS LAST, comment_id
LIMIT 20
