-- Each row of the feed once for every key constraint that it breaks on its own.
SELECT *, 'null_date_time' AS violation FROM generation_feed WHERE date_time IS NULL
UNION ALL
SELECT *, 'null_plant_id' FROM generation_feed WHERE plant_id IS NULL
UNION ALL
SELECT *, 'null_source_key' FROM generation_feed WHERE source_key IS NULL
UNION ALL
SELECT *, 'key_too_long' FROM generation_feed WHERE length(source_key) > 15
