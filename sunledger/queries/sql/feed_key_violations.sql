SELECT plant_id, source_key, date_time, violation, count(*) AS n_rows
FROM malformed_messages
GROUP BY ALL
UNION ALL
SELECT plant_id, source_key, date_time, 'duplicate_key', count(*)
FROM generation_feed
SEMI JOIN valid_messages USING (message_id)
GROUP BY plant_id, source_key, date_time
HAVING count(*) > 1
