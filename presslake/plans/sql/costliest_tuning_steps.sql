SELECT optimization_name, step_name, count(*) AS total_calls,
       sum(execution_time_ms)::BIGINT AS total_time_ms, avg(execution_time_ms) AS mean_time_ms,
       sum(records_affected)::BIGINT AS total_rows
FROM tuning_steps
WHERE execution_time_ms IS NOT NULL
GROUP BY ALL
ORDER BY total_time_ms DESC, optimization_name, step_name
LIMIT 20
