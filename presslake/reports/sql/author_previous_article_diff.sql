SELECT news_id, author_id, first_name || ' ' || last_name AS author_name, publish_date, views_count,
       lag(views_count) OVER w AS prev_views,
       views_count::BIGINT - lag(views_count) OVER w AS views_diff
FROM news JOIN authors USING (author_id)
WINDOW w AS (PARTITION BY author_id ORDER BY publish_date, news_id)
