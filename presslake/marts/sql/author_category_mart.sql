SELECT author.first_name || ' ' || author.last_name AS author_name, category,
       count(*) AS articles_count, coalesce(sum(metrics.views), 0)::BIGINT AS total_views,
       coalesce(sum(metrics.likes), 0)::BIGINT AS total_likes,
       if(total_views > 0, round_even(10000 * total_likes / total_views, 0) / 100, 0)
           AS engagement_rate
FROM article_docs
WHERE metadata.is_active
GROUP BY author_name, category
