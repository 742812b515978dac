SELECT metadata.publish_date::DATE AS publish_day, category, count(*) AS articles_count,
       coalesce(sum(metrics.views), 0)::BIGINT AS total_views,
       coalesce(sum(metrics.likes), 0)::BIGINT AS total_likes,
       coalesce(sum(metrics.shares), 0)::BIGINT AS total_shares
FROM article_docs
WHERE metadata.is_active AND metadata.publish_date >= '2024-01-01'
GROUP BY ALL
ORDER BY publish_day DESC, total_views DESC, category NULLS LAST
LIMIT 20
