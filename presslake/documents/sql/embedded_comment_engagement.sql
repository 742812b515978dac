SELECT category, count(*) AS total_comments,
       round_even(100 * sum(entry.likes) / count(entry.likes), 0) / 100 AS avg_comment_likes,
       count(DISTINCT entry.user_name) AS unique_users
FROM (SELECT category, unnest(reader_comments) AS entry FROM article_docs WHERE metadata.is_active)
WHERE entry.is_approved
GROUP BY category
