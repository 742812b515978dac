SELECT doc_id, title, metrics.views, metrics.comments_count, metadata.publish_date,
       media.featured_image, ratings.average AS rating,
       list_transform(reader_comments, lambda entry: entry.body) AS comment_bodies
FROM article_docs
WHERE metadata.is_active AND category = 'sports'
ORDER BY metrics.views DESC NULLS LAST, doc_id
LIMIT 10
