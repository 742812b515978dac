WITH changes AS (
    SELECT doc_id, change_id, operation_type, changed_at,
           CASE WHEN operation_type <> 'delete' THEN full_document END AS d
    FROM doc_changes
    WHERE operation_type = 'delete'
       OR (operation_type IN ('insert', 'update', 'replace') AND full_document IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY change_id) = 1
), versions AS (
    SELECT doc_id, change_id, operation_type, changed_at AS valid_from, d.title, d.category,
           d.author.email AS author_email, d.metrics.views, d.metadata.is_active
    FROM changes
    UNION ALL
    SELECT doc_id, NULL, 'snapshot', NULL, title, category, author.email, metrics.views,
           metadata.is_active
    FROM article_docs
)
SELECT doc_id, row_number() OVER w AS version_no, change_id, operation_type, valid_from,
       lead(valid_from) OVER w AS valid_to,
       lead(change_id) OVER w IS NULL AND operation_type <> 'delete' AS is_current,
       title, category, author_email, views, is_active
FROM versions
WINDOW w AS (PARTITION BY doc_id ORDER BY change_id NULLS FIRST)
