SELECT category, count(*) AS total_articles, coalesce(sum(metrics.views), 0)::BIGINT AS total_views,
       coalesce(sum(metrics.likes), 0)::BIGINT AS total_likes,
       round_even(100 * sum(metrics.views) / count(metrics.views), 0) / 100 AS avg_views,
       round_even(10000 * total_likes / nullif(total_views, 0), 0) / 100 AS engagement_rate
FROM article_docs
WHERE metadata.is_active AND metadata.publish_date >= '2025-02-13'
GROUP BY category
