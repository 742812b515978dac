SELECT category, count(*) AS articles_count FROM article_docs GROUP BY category
