SELECT count(*) AS total_news, min(publish_date) AS earliest_date, max(publish_date) AS latest_date,
       count(DISTINCT category_id) AS categories_count, count(DISTINCT source_id) AS sources_count
FROM news
