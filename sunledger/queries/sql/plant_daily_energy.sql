SELECT
    plant_id,
    date_time::DATE AS day,
    round(sum(ac_power / 4)::DECIMAL(38, 7), 0)::DOUBLE AS energy_kwh,
    count(*) AS n_readings
FROM generation
GROUP BY ALL
