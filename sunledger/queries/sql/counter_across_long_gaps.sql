SELECT
    plant_id,
    source_key,
    previous_time AS gap_start,
    date_time AS gap_end,
    floor(epoch(date_time - previous_time))::BIGINT AS gap_seconds,
    round((total_yield - previous_total)::DECIMAL(38, 7), 0)::DOUBLE AS counter_increase_kwh
FROM reading_steps
WHERE date_time - previous_time > INTERVAL 24 HOUR
