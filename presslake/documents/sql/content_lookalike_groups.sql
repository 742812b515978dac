WITH shaped AS (
    SELECT doc_id, length(body)::INT AS content_length, metadata.word_count,
           count(*) OVER (PARTITION BY length(body), metadata.word_count) AS group_size,
           title, body[1:100] AS preview
    FROM article_docs WHERE length(body) > 100
)
FROM shaped
WHERE group_size > 1
QUALIFY dense_rank() OVER (ORDER BY group_size DESC, content_length, word_count NULLS LAST) <= 5
