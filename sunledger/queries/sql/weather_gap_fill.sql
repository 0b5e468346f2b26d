WITH neighbours AS (
    SELECT
        plant_id,
        date_time AS time_before,
        irradiation AS sun_before,
        lead(date_time) OVER in_time AS time_after,
        lead(irradiation) OVER in_time AS sun_after
    FROM weather
    WHERE irradiation IS NOT NULL
    WINDOW in_time AS (PARTITION BY plant_id ORDER BY date_time)
),
quarters AS (
    SELECT
        *,
        unnest(generate_series(date_trunc('hour', time_before), time_after, INTERVAL 15 MINUTE))
            AS date_time
    FROM neighbours
    WHERE time_after - time_before <= INTERVAL 1 HOUR
)
SELECT
    plant_id,
    date_time,
    time_before,
    time_after,
    sun_before + (sun_after - sun_before)
        * (epoch(date_time - time_before) / epoch(time_after - time_before)) AS irradiation
FROM quarters
WHERE date_time > time_before AND date_time < time_after
