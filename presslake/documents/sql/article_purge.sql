SELECT doc_id, title, metadata.is_active, status.is_archived, metrics.views
FROM article_docs
WHERE metadata.is_active IS NOT FALSE AND status.is_archived IS NOT TRUE
  AND (metrics.views IS NULL OR metrics.views >= 100)
