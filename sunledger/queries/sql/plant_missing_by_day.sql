SELECT plant_id, date_time::DATE AS day, count(*) AS missing_intervals
FROM plant_missing_timestamps
GROUP BY ALL
