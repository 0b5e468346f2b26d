-- NaN is found by its text, because Parquet statistics leave it out and can mislead isnan().
SELECT
    date_time,
    plant_id,
    source_key,
    CASE WHEN dc_power::VARCHAR NOT LIKE '%nan' THEN dc_power END AS dc_power,
    CASE WHEN ac_power::VARCHAR NOT LIKE '%nan' THEN ac_power END AS ac_power,
    CASE WHEN daily_yield::VARCHAR NOT LIKE '%nan' THEN daily_yield END AS daily_yield,
    CASE WHEN total_yield::VARCHAR NOT LIKE '%nan' THEN total_yield END AS total_yield,
    message_id,
    received_at
FROM valid_messages
QUALIFY 1 = row_number() OVER (
    PARTITION BY date_time, plant_id, source_key ORDER BY received_at DESC, message_id DESC
)
