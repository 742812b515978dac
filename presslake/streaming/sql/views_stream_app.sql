WITH messages AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS j
    FROM topic_messages WHERE topic = 'news.views.events'
), views AS (
    SELECT partition_no, msg_offset, appended_at,
           if(json_type(j, '$.entityId') = 'VARCHAR', j ->> '$.entityId', 'unknown') AS article_key,
           list_transform(['categoryId', 'viewsCount', 'likesCount'], lambda name: coalesce(
               CASE WHEN json_type(j, '$.payload.' || name) IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(j ->> ('$.payload.' || name) AS BIGINT) END, 0)) AS numbers
    FROM messages WHERE json_type(j) = 'OBJECT'
)
SELECT partition_no, msg_offset, article_key, numbers[1] AS category_id,
       CASE category_id WHEN 1 THEN 'politics' WHEN 2 THEN 'sports' WHEN 3 THEN 'technology'
           WHEN 4 THEN 'entertainment' WHEN 5 THEN 'business' WHEN 6 THEN 'health'
           WHEN 7 THEN 'science' ELSE 'unknown' END AS category_label,
       least(round_even(10000 * numbers[3]::HUGEINT / greatest(numbers[2], 1), 0) / 10000, 1)
           AS engagement_score,
       row_number() OVER (PARTITION BY article_key ORDER BY appended_at, partition_no, msg_offset)
           AS total_views,
       row_number() OVER (PARTITION BY numbers[1] ORDER BY appended_at, partition_no, msg_offset)
           - count(*) OVER (PARTITION BY numbers[1] ORDER BY appended_at
                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 60 SECONDS PRECEDING)
           AS window_count
FROM views
