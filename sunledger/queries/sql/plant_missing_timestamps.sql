SELECT plant_id, unnest((SELECT list(date_time) FROM period_slots)) AS date_time
FROM (SELECT DISTINCT plant_id FROM generation)
EXCEPT
SELECT plant_id, date_time FROM generation
