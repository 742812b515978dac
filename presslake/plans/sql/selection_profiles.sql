-- What partition_layout_comparison returns, without the measured times.
WITH tests AS (
    SELECT unnest(['full_table', 'date_range', 'category_query', 'complex_filter']) AS test_name
), articles AS (
    SELECT *, publish_date BETWEEN '2023-06-01' AND '2023-06-30' AS in_period,
           category_name = 'technology' AS in_category
    FROM news LEFT JOIN categories USING (category_id)
), selected AS (
    SELECT 'full_table' AS test_name, * FROM articles
    UNION ALL SELECT 'date_range', * FROM articles WHERE in_period
    UNION ALL SELECT 'category_query', * FROM articles WHERE in_category
    UNION ALL SELECT 'complex_filter', * FROM articles WHERE in_period AND in_category AND is_active
)
SELECT test_name, unnest(['normal', 'partitioned']) AS table_type, count(news_id) AS rows_returned,
       min(publish_date) AS earliest_date, max(publish_date) AS latest_date,
       count(DISTINCT category_id) AS categories_count, count(DISTINCT source_id) AS sources_count
FROM tests LEFT JOIN selected USING (test_name)
GROUP BY test_name
