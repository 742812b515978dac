WITH hashes AS (
    SELECT 'content_hash' AS hash_column, content_hash AS hash FROM article_docs
    UNION ALL SELECT 'title_hash', title_hash FROM article_docs
), sized AS (
    SELECT *, count(hash) OVER (PARTITION BY hash_column, hash) AS holders FROM hashes
)
SELECT hash_column, count(*) FILTER (holders = 0) AS missing_hashes, count(hash) AS total_articles,
       count(DISTINCT hash) AS unique_articles,
       round_even(10000 * (total_articles - unique_articles) / nullif(total_articles, 0), 0) / 100
           AS duplication_rate,
       count(DISTINCT hash) FILTER (holders > 1) AS duplicate_groups,
       coalesce(sum(holders - 1) FILTER (holders > 1), 0)::BIGINT AS duplicate_pairs
FROM (VALUES ('content_hash'), ('title_hash')) AS checked (hash_column)
LEFT JOIN sized USING (hash_column)
GROUP BY hash_column
