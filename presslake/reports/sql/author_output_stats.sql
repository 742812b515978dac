SELECT author_id, first_name || ' ' || last_name AS author_name, count(*) AS articles_written,
       count(DISTINCT category_id) AS categories_covered, sum(views_count)::BIGINT AS total_views,
       round(10 * sum(views_count) / count(views_count)) / 10 AS avg_views_per_article,
       max(views_count) AS max_views, sum(likes_count)::BIGINT AS total_likes,
       row_number() OVER (ORDER BY sum(views_count) DESC NULLS LAST, author_id) AS views_place,
       row_number() OVER (ORDER BY count(*) DESC, author_id) AS output_place
FROM news JOIN authors USING (author_id)
GROUP BY author_id, author_name
HAVING count(*) >= 5
