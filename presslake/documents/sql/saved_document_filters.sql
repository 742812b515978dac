WITH tested AS (
    SELECT doc_id, title, metrics.views, unnest([
        CASE WHEN category = 'technology' AND metrics.views > 1000 AND metrics.comments_count > 5
              AND len(list_filter(reader_comments, lambda entry: entry.is_approved)) > 0
             THEN 'discussed_technology' END,
        CASE WHEN metadata.publish_date >= '2024-01-01' AND category IN ('technology', 'science')
              AND status.is_published AND status.is_approved
             THEN 'approved_recent' END,
        CASE WHEN category IN ('politics', 'business')
              AND coalesce(outlet.country NOT IN ('USA', 'UK'), true)
              AND metadata.sentiment IN ('positive', 'neutral')
              AND ratings.average >= 4 AND NOT isnan(ratings.average)
             THEN 'well_rated_abroad' END,
        CASE WHEN metadata.is_active AND category = 'technology'
              AND metadata.publish_date >= '2023-01-01'
             THEN 'active_technology' END,
        CASE WHEN metadata.is_active AND list_contains(metadata.tags, 'ai') THEN 'tagged_ai' END,
        CASE WHEN metrics.views > 15000 AND author.email GLOB '*1[0-9]@*' THEN 'author_pattern' END
    ]) AS filter_name
    FROM article_docs
)
SELECT filter_name, doc_id, title, views FROM tested WHERE filter_name IS NOT NULL
