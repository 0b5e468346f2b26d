SELECT
    plant_id,
    count(*) AS missing_total,
    count(*) FILTER (daylight) AS missing_daylight,
    count(*) FILTER (NOT daylight) AS missing_night
FROM plant_missing_timestamps
JOIN period_slots USING (date_time)
GROUP BY plant_id
