WITH kept AS (
    SELECT doc_id, content_hash, title, (
        SELECT coalesce(list(doc_id ORDER BY doc_id), []) FROM article_docs later
        WHERE later.content_hash = d.content_hash AND later.doc_id > d.doc_id
    ) AS removed_ids
    FROM article_docs d
    WHERE NOT EXISTS (
        FROM article_docs earlier
        WHERE earlier.content_hash = d.content_hash AND earlier.doc_id < d.doc_id
    )
)
SELECT doc_id, content_hash, title, len(removed_ids) AS removed_count, removed_ids FROM kept
