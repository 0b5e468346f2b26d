SELECT
    plant_id,
    count(*) FILTER (dropped) AS daily_drops,
    count(*) FILTER (dropped AND date_time::TIME BETWEEN '06:00' AND '18:30')
        AS daily_drops_in_daylight
FROM (
    SELECT later.plant_id, later.date_time, later.daily_yield < earlier.daily_yield AS dropped
    FROM reading_steps AS later
    LEFT JOIN generation AS earlier
        ON earlier.plant_id = later.plant_id
        AND earlier.source_key = later.source_key
        AND earlier.date_time = later.previous_time
        AND earlier.date_time::DATE = later.date_time::DATE
)
GROUP BY plant_id
