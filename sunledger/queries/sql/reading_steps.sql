-- Each reading beside the same inverter's previous one.
SELECT
    *,
    lag(date_time) OVER in_time AS previous_time,
    lag(total_yield) OVER in_time AS previous_total,
    lead(date_time) OVER in_time AS next_time
FROM generation
WINDOW in_time AS (PARTITION BY plant_id, source_key ORDER BY date_time)
