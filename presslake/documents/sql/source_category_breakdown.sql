WITH active AS (
    SELECT outlet.name AS source_name, category, metrics.views, metrics.likes,
           first_value(outlet.country) OVER (PARTITION BY outlet.name ORDER BY doc_id) AS country
    FROM article_docs WHERE metadata.is_active
)
SELECT source_name, category, country, count(*) AS articles_count,
       coalesce(sum(views), 0)::BIGINT AS total_views,
       round_even(100 * total_views / articles_count, 0) / 100 AS avg_views,
       round_even(100000 * coalesce(sum(likes), 0) / nullif(total_views, 0), 0) / 1000
           AS engagement_rate
FROM active
GROUP BY source_name, category, country
ORDER BY total_views DESC, source_name NULLS LAST, category NULLS LAST
LIMIT 25
