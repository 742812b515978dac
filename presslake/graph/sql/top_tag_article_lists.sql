WITH tagged AS (
    SELECT tag_name, news_id, title, count(*) OVER (PARTITION BY tag_name) AS articles_count
    FROM news JOIN news_tags USING (news_id) JOIN tags USING (tag_id)
    GROUP BY tag_name, news_id, title
)
FROM tagged QUALIFY dense_rank() OVER (ORDER BY articles_count DESC, tag_name) <= 5
