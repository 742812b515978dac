WITH words AS (
    SELECT doc_id, weight, lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS word
    FROM article_docs, LATERAL (VALUES
        (10, title), (5, array_to_string(seo.keywords, ' ')),
        (3, array_to_string(metadata.tags, ' ')), (1, body)
    ) AS fields (weight, text)
), hits AS (
    SELECT doc_id, sum(weight)::BIGINT AS score
    FROM words WHERE word IN ('technology', 'innovation') GROUP BY doc_id
)
SELECT category, count(*) AS total_articles,
       round_even(1000 * sum(score) / count(*), 0) / 1000 AS avg_score,
       coalesce(sum(metrics.views), 0)::BIGINT AS total_views,
       coalesce(sum(metrics.likes), 0)::BIGINT AS total_likes,
       round_even(10000 * total_likes / nullif(total_views, 0), 0) / 100 AS engagement_rate,
       list({doc_id: doc_id, title: title, score: score, views: metrics.views}
            ORDER BY score DESC, doc_id)[1:3] AS top_articles
FROM hits JOIN article_docs USING (doc_id)
GROUP BY category
