SELECT message_id, violation FROM malformed_messages
UNION
SELECT message_id, 'duplicate_key'
FROM valid_messages
QUALIFY count(*) OVER (PARTITION BY date_time, plant_id, source_key) > 1
UNION
SELECT message_id, 'already_stored'
FROM valid_messages
SEMI JOIN generation USING (date_time, plant_id, source_key)
