SELECT
    plant_id,
    source_key,
    day,
    stale.energy_kwh AS energy_before_kwh,
    stale.n_readings AS readings_before,
    fresh.energy_kwh,
    fresh.n_readings,
    fresh.n_readings / 96 AS completeness
FROM (
    SELECT
        plant_id,
        source_key,
        date_time::DATE AS day,
        sum(energy_kwh) AS energy_kwh,
        count(*) AS n_readings
    FROM merged_readings
    GROUP BY ALL
    HAVING bool_or(was_sent)
) AS fresh
LEFT JOIN daily_energy AS stale USING (plant_id, source_key, day)
