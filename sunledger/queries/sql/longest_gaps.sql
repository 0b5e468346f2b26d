SELECT
    plant_id,
    source_key,
    previous_time AS last_reading_before_gap,
    date_time AS first_reading_after_gap,
    floor(epoch(date_time - previous_time))::BIGINT AS gap_seconds
FROM reading_steps
WHERE date_time - previous_time > INTERVAL 1 HOUR
ORDER BY date_time - previous_time DESC, plant_id, source_key, date_time
LIMIT 20
