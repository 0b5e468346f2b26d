SELECT
    plant_id,
    source_key,
    count(*) AS missing_intervals,
    count(*) FILTER (date_time::TIME BETWEEN '06:00' AND '18:30') AS missing_daylight
FROM (SELECT DISTINCT plant_id, source_key FROM generation)
JOIN (SELECT DISTINCT plant_id, date_time FROM generation) USING (plant_id)
ANTI JOIN generation USING (plant_id, source_key, date_time)
GROUP BY plant_id, source_key
