SELECT news_id, 'news.articles.events' AS topic, news_id::VARCHAR AS msg_key,
       [{'header_key': 'eventType', 'header_value': 'ArticlePublished'},
        {'header_key': 'version', 'header_value': '1.0'},
        {'header_key': 'source', 'header_value': 'news-cms'}] AS headers,
       title, category_name, source_name, first_name || ' ' || last_name AS author_name,
       publish_date
FROM news
JOIN categories USING (category_id)
JOIN sources USING (source_id)
JOIN authors USING (author_id)
