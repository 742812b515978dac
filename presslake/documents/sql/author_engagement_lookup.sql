WITH leaders AS (
    SELECT author.email AS author_email, first(author.name ORDER BY doc_id) AS author_name,
           count(*) AS articles_count, coalesce(sum(metrics.views), 0)::BIGINT AS total_views,
           count(DISTINCT category) AS categories_count,
           round_even(100 * total_views / articles_count, 0) / 100 AS avg_views
    FROM article_docs
    WHERE metadata.is_active
    GROUP BY author_email
    ORDER BY total_views DESC, author_email NULLS LAST
    LIMIT 15
)
SELECT *, coalesce((
    SELECT round_even(10000 * sum(metrics.likes) / nullif(sum(metrics.views), 0), 0) / 100
    FROM article_docs WHERE author.name = author_name
), 0) AS engagement_rate
FROM leaders
