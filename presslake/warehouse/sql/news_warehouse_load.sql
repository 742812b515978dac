WITH checked AS (
    SELECT *, list_filter([
        CASE WHEN length(title) > 255 THEN 'title_too_long' END,
        CASE WHEN length(url) > 500 THEN 'url_too_long' END,
        CASE WHEN category_id IS NOT NULL
              AND category_id NOT IN (SELECT category_id FROM categories)
             THEN 'unknown_category' END,
        CASE WHEN source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM sources)
             THEN 'unknown_source' END,
        CASE WHEN author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM authors)
             THEN 'unknown_author' END
    ], lambda reason: reason IS NOT NULL) AS broken
    FROM news
), judged AS (
    SELECT *, CASE WHEN broken = [] AND EXISTS (
        FROM checked other
        WHERE other.broken = [] AND other.url = this.url AND other.news_id < this.news_id
    ) THEN ['duplicate_url'] ELSE broken END AS reasons
    FROM checked this
)
SELECT news_id, reasons = [] AS loaded, reasons, coalesce(views_count, 0) AS views_count,
       coalesce(likes_count, 0) AS likes_count, coalesce(shares_count, 0) AS shares_count,
       coalesce(is_active, true) AS is_active
FROM judged
