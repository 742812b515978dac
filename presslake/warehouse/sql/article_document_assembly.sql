SELECT news_id AS doc_id, title, publish_date, category_name AS category,
       CASE WHEN s.source_id IS NOT NULL
            THEN {name: source_name, website: website_url, country: s.country} END AS outlet,
       CASE WHEN a.author_id IS NOT NULL
            THEN {first_name: first_name, last_name: last_name, email: email} END AS author,
       {views: coalesce(views_count, 0)::BIGINT, likes: coalesce(likes_count, 0)::BIGINT,
        shares: coalesce(shares_count, 0)::BIGINT,
        comments_count: (SELECT count(*) FROM news_comments c WHERE c.news_id = n.news_id)}
           AS metrics,
       (SELECT coalesce(list(DISTINCT tag_name ORDER BY tag_name), [])
        FROM news_tags l JOIN tags USING (tag_id) WHERE l.news_id = n.news_id) AS tags,
       (SELECT coalesce(list(comment_id ORDER BY comment_id), [])
        FROM news_comments c WHERE c.news_id = n.news_id) AS comment_ids
FROM news n
LEFT JOIN categories USING (category_id)
LEFT JOIN sources s ON s.source_id = n.source_id
LEFT JOIN authors a ON a.author_id = n.author_id
