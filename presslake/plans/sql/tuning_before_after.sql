WITH sides AS (
    SELECT optimization_name, regexp_replace(step_name, '_(before|after)$', '') AS test_name,
           max(execution_time_ms) FILTER (ends_with(step_name, '_before')) AS before_ms,
           max(execution_time_ms) FILTER (ends_with(step_name, '_after')) AS after_ms
    FROM tuning_steps
    WHERE status = 'completed' AND execution_time_ms IS NOT NULL
      AND regexp_matches(step_name, '_(before|after)$')
    GROUP BY ALL
)
SELECT *,
       CASE WHEN before_ms IS NULL THEN NULL WHEN after_ms <= 0 THEN 0
            ELSE round(100 * before_ms::BIGINT / after_ms) / 100 END AS speedup,
       CASE WHEN after_ms IS NULL THEN NULL WHEN before_ms <= 0 THEN 0
            ELSE round(1000 * (before_ms::BIGINT - after_ms) / before_ms) / 10 END
           AS improvement_percent,
       CASE WHEN before_ms IS NULL OR after_ms IS NULL THEN 'incomplete'
            WHEN after_ms < before_ms THEN 'faster' WHEN after_ms > before_ms THEN 'slower'
            ELSE 'same' END AS verdict
FROM sides
