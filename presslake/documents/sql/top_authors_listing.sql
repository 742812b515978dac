SELECT author.email AS author_email, author.first_name || ' ' || author.last_name AS author_name,
       count(*) AS articles_count, coalesce(sum(metrics.views), 0)::BIGINT AS total_views,
       coalesce(sum(metrics.likes), 0)::BIGINT AS total_likes, max(metrics.views) AS max_views,
       round_even(100 * total_views / articles_count, 0) / 100 AS avg_views_per_article,
       if(total_views > 0, round_even(10000 * total_likes / total_views, 0) / 100, 0)
           AS engagement_rate,
       count(DISTINCT category) AS categories_covered,
       max(metadata.publish_date) AS last_article_date
FROM article_docs
WHERE metadata.is_active AND metadata.publish_date >= '2024-01-01'
GROUP BY author_email, author_name
HAVING count(*) >= 2
ORDER BY total_views DESC, author_email NULLS LAST, author_name NULLS LAST
LIMIT 20
