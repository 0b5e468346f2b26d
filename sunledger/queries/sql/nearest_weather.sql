WITH unmeasured AS (
    SELECT plant_id, date_time, count(*) AS n_readings
    FROM generation_clean
    WHERE flag_no_weather
    GROUP BY plant_id, date_time
),
measured AS (
    SELECT * FROM weather WHERE irradiation IS NOT NULL
)
SELECT
    unmeasured.*,
    earlier.date_time AS time_before,
    earlier.irradiation AS irradiation_before,
    later.date_time AS time_after,
    later.irradiation AS irradiation_after
FROM unmeasured
ASOF LEFT JOIN measured AS earlier
    ON earlier.plant_id = unmeasured.plant_id AND unmeasured.date_time > earlier.date_time
ASOF LEFT JOIN measured AS later
    ON later.plant_id = unmeasured.plant_id AND unmeasured.date_time < later.date_time
