SELECT
    plant_id,
    source_key,
    date_time AS silent_since,
    next_time AS resumed_at,
    floor(epoch(silence))::BIGINT AS silent_seconds,
    next_time IS NULL AS is_open
FROM (
    SELECT *, coalesce(next_time, max(date_time) OVER ()) - date_time AS silence FROM reading_steps
)
WHERE silence > INTERVAL 1 HOUR
