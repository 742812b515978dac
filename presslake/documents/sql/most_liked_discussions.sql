WITH titles AS (
    SELECT title, first(category ORDER BY doc_id) AS category FROM article_docs GROUP BY title
)
SELECT title, category, count(*) AS total_comments,
       coalesce(sum(likes), 0)::BIGINT AS total_comment_likes,
       count(DISTINCT user_name) AS unique_commenters,
       round_even(100 * total_comment_likes / total_comments, 0) / 100 AS avg_likes_per_comment
FROM titles JOIN news_comments ON article_title = title
GROUP BY title, category
ORDER BY total_comment_likes DESC, title
LIMIT 15
