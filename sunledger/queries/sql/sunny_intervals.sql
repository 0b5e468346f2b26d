-- Reported and imputed readings at the times of sunny weather.
SELECT output.*, irradiation, module_temperature
FROM (
    SELECT plant_id, source_key, date_time, ac_power, false AS from_gap FROM generation
    UNION ALL
    SELECT *, true FROM outage_readings
) AS output
JOIN weather USING (plant_id, date_time)
WHERE irradiation > 0.1
