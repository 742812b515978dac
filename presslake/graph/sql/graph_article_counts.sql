SELECT 'Category' AS label, category_name AS node_key, count(*) AS articles_count,
       coalesce(sum(views_count), 0)::BIGINT AS total_views
FROM news JOIN categories USING (category_id) GROUP BY category_name
UNION ALL
SELECT 'Source', source_name, count(*), coalesce(sum(views_count), 0)::BIGINT
FROM news JOIN sources USING (source_id) GROUP BY source_name
