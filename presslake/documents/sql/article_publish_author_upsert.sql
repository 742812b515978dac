WITH writes AS (
    SELECT *, CASE WHEN json_valid(request) THEN request::JSON END AS j
    FROM doc_writes ANTI JOIN article_docs USING (doc_id) WHERE op = 'insert'
), articles AS (
    SELECT author.email AS author_email, metrics.views, metadata.publish_date, NULL AS received_at
    FROM article_docs WHERE author.email IS NOT NULL
    UNION ALL
    SELECT j ->> '$.author.email',
           if(json_type(j, '$.metrics.views') IN ('BIGINT', 'UBIGINT'),
              try_cast(j ->> '$.metrics.views' AS BIGINT), 0),
           NULL, received_at
    FROM writes
    WHERE json_type(j, '$.author.email') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY write_id) = 1
)
SELECT author_email, count(*) AS total_articles, coalesce(sum(views), 0)::BIGINT AS total_views,
       coalesce(max(received_at), max(publish_date)) AS last_article_date,
       count(received_at) AS published_articles
FROM articles
GROUP BY author_email
