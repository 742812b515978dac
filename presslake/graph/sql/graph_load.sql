WITH people AS (
    FROM authors WHERE email IS NOT NULL
    QUALIFY author_id = max(author_id) OVER (PARTITION BY email)
)
SELECT 'Category' AS element, category_name AS from_key, NULL::VARCHAR AS to_key,
       last(description ORDER BY category_id) AS caption
FROM categories GROUP BY category_name
UNION SELECT 'Source', source_name, NULL, last(country ORDER BY source_id)
      FROM sources GROUP BY source_name
UNION SELECT 'Tag', tag_name, NULL, last(color ORDER BY tag_id) FROM tags GROUP BY tag_name
UNION SELECT 'Author', email, NULL, first_name || ' ' || last_name FROM people
UNION SELECT 'Article', news_id::VARCHAR, NULL, title FROM news
UNION SELECT 'WORKS_FOR', email, source_name, NULL FROM people JOIN sources USING (source_id)
UNION SELECT 'WROTE', email, news_id::VARCHAR, NULL
      FROM authors JOIN news USING (author_id) WHERE email IS NOT NULL
UNION SELECT 'PUBLISHED_IN', news_id::VARCHAR, source_name, NULL
      FROM news JOIN sources USING (source_id)
UNION SELECT 'IN_CATEGORY', news_id::VARCHAR, category_name, NULL
      FROM news JOIN categories USING (category_id)
UNION SELECT 'HAS_TAG', news_id::VARCHAR, tag_name, NULL
      FROM news JOIN news_tags USING (news_id) JOIN tags USING (tag_id)
