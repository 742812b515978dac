SELECT author.email AS author_email, author.first_name || ' ' || author.last_name AS author_name,
       metadata.publish_date::DATE AS publish_day, count(*) AS articles_count,
       coalesce(sum(metrics.views), 0)::BIGINT AS total_views,
       coalesce(sum(metrics.likes), 0)::BIGINT AS total_likes,
       coalesce(sum(metrics.shares), 0)::BIGINT AS total_shares,
       list_sort(list_distinct(list(category))) AS categories,
       count(DISTINCT category) AS categories_count,
       round_even(100 * total_views / articles_count, 0) / 100 AS avg_views_per_article,
       'inserted' AS merge_action
FROM article_docs
WHERE metadata.publish_date >= '2025-02-13'
GROUP BY 1, 2, 3
