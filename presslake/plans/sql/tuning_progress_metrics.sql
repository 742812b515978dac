SELECT optimization_name, count(*) AS total_steps,
       count(*) FILTER (status = 'completed'
                        OR (status = 'started' AND optimization_name = 'nightly_tuning'))
           AS completed_steps,
       count(*) FILTER (status = 'failed') AS failed_steps,
       avg(execution_time_ms) AS avg_execution_time,
       sum(records_affected)::BIGINT AS total_records_affected,
       round(1000 * completed_steps / total_steps) / 10 AS progress_percent
FROM tuning_steps
GROUP BY optimization_name
