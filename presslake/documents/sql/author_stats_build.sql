SELECT author.email AS author_email,
       first(author.name ORDER BY doc_id) FILTER (author.name IS NOT NULL) AS author_name,
       count(*) AS total_articles, coalesce(sum(metrics.views), 0)::BIGINT AS total_views,
       coalesce(sum(metrics.likes), 0)::BIGINT AS total_likes,
       coalesce(sum(metrics.shares), 0)::BIGINT AS total_shares,
       round(total_views / total_articles)::BIGINT AS avg_views_per_article,
       round(10000 * total_likes / nullif(total_views, 0)) / 100 AS avg_engagement_rate,
       list_sort(list_distinct(list(category))) AS categories,
       list(doc_id ORDER BY doc_id) AS doc_ids
FROM article_docs
WHERE author.email IS NOT NULL
GROUP BY author_email
