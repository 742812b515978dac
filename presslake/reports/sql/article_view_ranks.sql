SELECT news_id, category_name, views_count,
       rank() OVER (PARTITION BY category_id ORDER BY views_count DESC NULLS LAST)
           AS rank_in_category,
       dense_rank() OVER (ORDER BY views_count DESC NULLS LAST) AS global_rank
FROM news JOIN categories USING (category_id)
WHERE is_active
