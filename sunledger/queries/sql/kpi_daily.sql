WITH sunlight AS (
    SELECT
        plant_id,
        date_time::DATE AS day,
        coalesce(sum(irradiation / 4), 0) AS insolation_kwh_m2,
        count(*) AS n_weather
    FROM weather
    GROUP BY ALL
),
states AS (
    SELECT
        plant_id,
        source_key,
        date_time::DATE AS day,
        count(*) FILTER (state = 'up') AS up,
        count(*) FILTER (state = 'down') AS down
    FROM interval_status
    GROUP BY ALL
)
SELECT
    plant_id,
    source_key,
    day,
    energy_kwh,
    n_readings,
    insolation_kwh_m2,
    n_weather,
    completeness,
    (n_readings >= 87 AND n_weather >= 87) IS TRUE AS pr_valid,
    energy_kwh / nullif(capacity_kwp, 0) AS specific_yield,
    CASE WHEN pr_valid THEN specific_yield / nullif(insolation_kwh_m2, 0) END AS pr,
    coalesce(up, 0) AS sunny_intervals_up,
    coalesce(down, 0) AS sunny_intervals_down,
    up / nullif(up + down, 0) AS availability
FROM daily_energy
JOIN plant_capacity USING (plant_id)
LEFT JOIN sunlight USING (plant_id, day)
LEFT JOIN states USING (plant_id, source_key, day)
