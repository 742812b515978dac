WITH people AS (
    SELECT email, first_name || ' ' || last_name AS author_name, source_name AS employer_name
    FROM authors LEFT JOIN sources USING (source_id)
    QUALIFY author_id = max(author_id) OVER (PARTITION BY email)
), tagged AS (
    SELECT news_id, list_sort(list_distinct(list(tag_name))) AS names
    FROM news_tags JOIN tags USING (tag_id) GROUP BY news_id
)
SELECT news_id, title, category_name, source_name, people.email AS author_email, author_name,
       employer_name, coalesce(names, []) AS tags,
       first_name || ' ' || last_name AS table_author_name,
       author_name IS NOT DISTINCT FROM table_author_name AS agrees
FROM news
LEFT JOIN categories USING (category_id)
LEFT JOIN sources USING (source_id)
LEFT JOIN authors USING (author_id)
LEFT JOIN people ON people.email = authors.email
LEFT JOIN tagged USING (news_id)
