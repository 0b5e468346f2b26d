SELECT
    plant_id,
    source_key,
    date_time::DATE AS day,
    count(*) AS n_compared,
    sum(ac_power / 4) AS energy_kwh,
    sum(level / 4) AS peer_energy_kwh,
    energy_kwh / peer_energy_kwh AS peer_ratio
FROM generation
JOIN (
    SELECT plant_id, date_time, median(ac_power) AS level
    FROM generation
    WHERE ac_power > 0
    GROUP BY plant_id, date_time
    HAVING count(*) >= 3
) USING (plant_id, date_time)
WHERE ac_power IS NOT NULL
GROUP BY plant_id, source_key, day
