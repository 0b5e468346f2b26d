SELECT plant_id, count(*) AS missing_total, count(*) FILTER (daylight) AS missing_daylight
FROM (
    SELECT plant_id, unnest((SELECT list(date_time) FROM period_slots)) AS date_time
    FROM (SELECT DISTINCT plant_id FROM weather)
    EXCEPT
    SELECT plant_id, date_time FROM weather
)
JOIN period_slots USING (date_time)
GROUP BY plant_id
