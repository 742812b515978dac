FROM tuning_steps ORDER BY created_at DESC NULLS LAST, step_id DESC LIMIT 5
