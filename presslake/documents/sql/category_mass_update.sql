SELECT doc_id, coalesce(category = 'technology' AND metadata.is_active, false) AS "matched",
       if("matched", coalesce(metrics.views, 0) + 10, metrics.views) AS views,
       if("matched", coalesce(metrics.comments_count, 0) + 1, metrics.comments_count)
           AS comments_count,
       metrics.likes, if("matched", 'advanced', metadata.reading_level) AS reading_level,
       if("matched", TIMESTAMP '2025-03-15', updated_at) AS updated_at
FROM article_docs
