WITH people AS (
    FROM authors WHERE email IS NOT NULL
    QUALIFY author_id = max(author_id) OVER (PARTITION BY email)
), counts (kind, element, n) AS (
    SELECT 'node', 'Category', count(DISTINCT category_name) FROM categories
    UNION ALL SELECT 'node', 'Source', count(DISTINCT source_name) FROM sources
    UNION ALL SELECT 'node', 'Tag', count(DISTINCT tag_name) FROM tags
    UNION ALL SELECT 'node', 'Author', count(*) FROM people
    UNION ALL SELECT 'node', 'Article', count(*) FROM news
    UNION ALL SELECT 'edge', 'WORKS_FOR', count(*) FROM people JOIN sources USING (source_id)
    UNION ALL SELECT 'edge', 'WROTE', count(email) FROM authors JOIN news USING (author_id)
    UNION ALL SELECT 'edge', 'PUBLISHED_IN', count(*) FROM news JOIN sources USING (source_id)
    UNION ALL SELECT 'edge', 'IN_CATEGORY', count(*) FROM news JOIN categories USING (category_id)
    UNION ALL SELECT 'edge', 'HAS_TAG', count(DISTINCT (news_id, tag_name))
              FROM news JOIN news_tags USING (news_id) JOIN tags USING (tag_id)
)
SELECT kind, element, sum(n)::BIGINT AS element_count
FROM counts
WHERE n > 0
GROUP BY kind, ROLLUP (element)
