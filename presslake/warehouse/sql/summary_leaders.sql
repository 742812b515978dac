WITH filed AS (
    SELECT 'category' AS summary, category_id AS entity_id, category_name AS entity_name,
           views_count, likes_count
    FROM news JOIN categories USING (category_id) WHERE is_active
    UNION ALL
    SELECT 'author', author_id, first_name || ' ' || last_name, views_count, likes_count
    FROM news JOIN authors USING (author_id)
    UNION ALL
    SELECT 'source', source_id, source_name, views_count, likes_count
    FROM news JOIN sources USING (source_id)
), summaries AS (
    SELECT summary, entity_id, entity_name, count(*) AS articles_count,
           sum(views_count)::BIGINT AS total_views, avg(views_count) AS avg_views,
           max(views_count) AS max_views, sum(likes_count)::BIGINT AS total_likes
    FROM filed
    GROUP BY summary, entity_id, entity_name
    HAVING summary <> 'author' OR count(*) > 10
)
SELECT *, row_number() OVER (
    PARTITION BY summary
    ORDER BY CASE summary WHEN 'category' THEN articles_count WHEN 'author' THEN total_views
                          ELSE avg_views END DESC NULLS LAST, entity_id
)::INT AS place
FROM summaries
QUALIFY place <= 5
