SELECT tag, count(*) AS tag_usage_count
FROM (SELECT unnest(metadata.tags) AS tag FROM article_docs WHERE metadata.is_active)
WHERE tag IS NOT NULL
GROUP BY tag
ORDER BY tag_usage_count DESC, tag
LIMIT 5
