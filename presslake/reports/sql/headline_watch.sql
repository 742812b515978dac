SELECT count(*) FILTER (title LIKE '%technology%') AS matching_articles,
       count(*) FILTER (created_at > '2025-03-14 23:00:00') AS recent_articles,
       count(*) FILTER (title LIKE '%technology%' OR created_at > '2025-03-14 23:00:00')
           AS watched_articles
FROM news
