SELECT metadata.publish_date::DATE AS publish_day,
       coalesce(author.first_name || ' ' || author.last_name, 'Author_' || doc_id) AS author_name,
       coalesce(category, 'general') AS category, count(*) AS articles_count,
       sum(metrics.views)::BIGINT AS total_views,
       coalesce(sum(metrics.likes), 0)::BIGINT AS total_likes,
       coalesce(sum(metrics.shares), 0)::BIGINT AS total_shares,
       coalesce(sum(metrics.comments_count), 0)::BIGINT AS total_comments,
       round_even(100 * sum(coalesce(metrics.reading_time, 3)) / count(*), 0) / 100
           AS avg_reading_time,
       round_even(100 * sum(coalesce(metadata.word_count, 300)) / count(*), 0) / 100
           AS avg_word_count,
       list_unique(flatten(list(metadata.tags)))::BIGINT AS unique_tags_count,
       count(DISTINCT coalesce(outlet.name, 'Unknown')) AS sources_used_count,
       round_even(1000 * count(*) FILTER (metadata.sentiment = 'positive') / count(*), 0) / 10
           AS positive_sentiment_ratio,
       round_even(1000 * count(*) FILTER (metadata.reading_level = 'advanced') / count(*), 0) / 10
           AS advanced_content_ratio,
       round_even(100000 * total_likes / total_views, 0) / 1000 AS engagement_rate,
       round_even(100000 * total_shares / total_views, 0) / 1000 AS virality_rate,
       round_even(100000 * total_comments / total_views, 0) / 1000 AS comment_engagement,
       round_even((3 * total_views + round(4000 * engagement_rate) + round(2000 * virality_rate)
                   + 100 * unique_tags_count) / 100, 0) / 100 AS author_score
FROM article_docs
WHERE metadata.is_active AND metadata.publish_date >= '2023-01-01' AND metrics.views > 0
GROUP BY 1, 2, 3
