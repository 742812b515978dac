WITH months AS (
    SELECT category_id, category_name, unnest(range(1, 13)) AS x FROM categories
), points AS (
    SELECT category_name, x, coalesce(sum(views_count), 0) AS y
    FROM months LEFT JOIN news
      ON news.category_id = months.category_id
     AND date_diff('month', DATE '2024-02-01', publish_date) = x
    GROUP BY ALL
)
SELECT category_name, sum(y)::BIGINT AS total_views, regr_slope(y, x) AS monthly_trend,
       regr_intercept(y, x) + 13 * regr_slope(y, x) AS forecast_views
FROM points
GROUP BY category_name
