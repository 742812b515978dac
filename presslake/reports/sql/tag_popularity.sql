SELECT tag_id, tag_name, count(*) AS usage_count, avg(views_count) AS avg_views
FROM tags JOIN news_tags USING (tag_id) JOIN news USING (news_id)
GROUP BY ALL
