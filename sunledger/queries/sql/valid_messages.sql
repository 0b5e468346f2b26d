-- The feed's messages with a usable key, each once.
SELECT DISTINCT *
FROM generation_feed
WHERE date_time IS NOT NULL AND plant_id IS NOT NULL AND length(source_key) <= 15
