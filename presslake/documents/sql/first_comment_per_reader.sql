WITH entries AS (
    SELECT doc_id, title, unnest(reader_comments) AS entry,
           generate_subscripts(reader_comments, 1)::INT AS list_position
    FROM article_docs
    WHERE len(list_filter(reader_comments, lambda c: c.is_approved)) > 0
)
SELECT doc_id, entry.user_name, title, list_position, entry.comment_no, entry.body, entry.likes,
       entry.is_approved
FROM entries
WHERE entry.user_name IS NOT NULL
QUALIFY list_position = min(list_position) OVER (PARTITION BY doc_id, entry.user_name)
