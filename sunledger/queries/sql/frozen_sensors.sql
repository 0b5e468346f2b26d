-- A reading is frozen if the three rows around it all have a value, and the same one.
SELECT
    plant_id,
    count(*) FILTER (temperature_stuck) AS frozen_module_temp,
    count(*) FILTER (sun_stuck) AS frozen_irradiation
FROM (
    SELECT
        plant_id,
        count(module_temperature) OVER trio = 3
            AND min(module_temperature) OVER trio = max(module_temperature) OVER trio
            AS temperature_stuck,
        irradiation > 0
            AND count(irradiation) OVER trio = 3
            AND min(irradiation) OVER trio = max(irradiation) OVER trio
            AS sun_stuck
    FROM weather
    WINDOW trio AS (
        PARTITION BY plant_id ORDER BY date_time ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
    )
)
GROUP BY plant_id
