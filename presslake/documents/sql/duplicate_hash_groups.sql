SELECT content_hash, doc_id, title, count(*) OVER w AS group_size, min(doc_id) OVER w AS kept_doc_id
FROM article_docs
WHERE content_hash IS NOT NULL
WINDOW w AS (PARTITION BY content_hash)
QUALIFY group_size > 1
