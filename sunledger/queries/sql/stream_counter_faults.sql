SELECT plant_id, source_key, date_time, total_yield, previous_time, previous_total
FROM reading_steps
WHERE total_yield = 0 OR total_yield < previous_total
