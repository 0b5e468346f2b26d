SELECT
    plant_id,
    source_key,
    date_time::DATE AS day,
    coalesce(sum(ac_power / 4), 0) AS energy_kwh,
    count(*) AS n_readings,
    count(*) / 96 AS completeness,
    max(date_time) AS last_reading
FROM generation
GROUP BY ALL
