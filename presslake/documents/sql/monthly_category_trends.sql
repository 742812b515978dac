SELECT strftime(metadata.publish_date, '%Y-%m') AS period, category, count(*) AS monthly_articles,
       coalesce(sum(metrics.views), 0)::BIGINT AS monthly_views,
       coalesce(sum(metrics.likes), 0)::BIGINT AS monthly_likes,
       coalesce(sum(metrics.shares), 0)::BIGINT AS monthly_shares,
       round_even(10000 * monthly_likes / greatest(monthly_views, 1), 0) / 100 AS engagement_rate
FROM article_docs
WHERE metadata.is_active
GROUP BY 1, 2
