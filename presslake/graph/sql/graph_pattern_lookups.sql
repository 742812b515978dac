WITH people AS (
    FROM authors WHERE email IS NOT NULL
    QUALIFY author_id = max(author_id) OVER (PARTITION BY email)
), outlets AS (
    FROM sources QUALIFY source_id = max(source_id) OVER (PARTITION BY source_name)
)
SELECT 'in_category' AS lookup_name, news_id::VARCHAR AS node_key, title AS caption,
       views_count::DOUBLE AS figure
FROM news JOIN categories USING (category_id) WHERE category_name = 'technology'
UNION
SELECT 'with_tag', news_id::VARCHAR, title, views_count
FROM news JOIN news_tags USING (news_id) JOIN tags USING (tag_id) WHERE tag_name = 'ai'
UNION
SELECT 'in_source', news_id::VARCHAR, title, views_count
FROM news JOIN sources USING (source_id) WHERE source_name = 'Ovrelun Wire'
UNION
SELECT 'rated_authors', email, first_name || ' ' || last_name, rating
FROM people WHERE country = 'USA' AND rating > 8 AND NOT isnan(rating)
UNION
SELECT 'uk_staff', email, source_name, rating
FROM people JOIN sources USING (source_id) JOIN outlets USING (source_name)
WHERE outlets.country = 'UK'
UNION
SELECT 'reliable_sources', source_name, country, reliability FROM outlets WHERE reliability = 9
UNION
SELECT 'busy_categories', category_name, NULL, round(avg(views_count))
FROM news JOIN categories USING (category_id)
GROUP BY category_name HAVING avg(views_count) > 20000
