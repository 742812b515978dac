SELECT category, tag, count(*) AS tag_usage_count, coalesce(sum(views), 0)::BIGINT AS total_views,
       round_even(100 * sum(views) / count(views), 0) / 100 AS avg_views
FROM (SELECT category, metrics.views, unnest(metadata.tags) AS tag
      FROM article_docs WHERE metadata.is_active)
WHERE tag IS NOT NULL
GROUP BY ALL
ORDER BY tag_usage_count DESC, category NULLS LAST, tag
LIMIT 20
