SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
UNION ALL SELECT 'sources', count(*) FROM sources
UNION ALL SELECT 'tags', count(*) FROM tags
UNION ALL SELECT 'authors', count(*) FROM authors
UNION ALL SELECT 'news', count(*) FROM news
UNION ALL SELECT 'news_tags', count(*) FROM news_tags
UNION ALL SELECT 'news_comments', count(*) FROM news_comments
UNION ALL SELECT 'article_docs', count(*) FROM article_docs
UNION ALL SELECT 'doc_writes', count(*) FROM doc_writes
UNION ALL SELECT 'doc_changes', count(*) FROM doc_changes
UNION ALL SELECT 'topic_messages', count(*) FROM topic_messages
UNION ALL SELECT 'tuning_steps', count(*) FROM tuning_steps
