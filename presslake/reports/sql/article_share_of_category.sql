SELECT news_id, category_name, views_count, (sum(views_count) OVER w)::BIGINT AS category_views,
       round(10000 * views_count::BIGINT / sum(views_count) OVER w) / 100 AS percent_of_category
FROM news JOIN categories USING (category_id)
WHERE views_count > 0
WINDOW w AS (PARTITION BY category_id)
