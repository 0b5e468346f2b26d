SELECT
    plant_id,
    source_key,
    date_time,
    CASE
        WHEN reading.ac_power > 0 THEN 'up'
        WHEN reading.ac_power = 0 OR outage.ac_power IS NOT NULL THEN 'down'
        ELSE 'excluded'
    END AS state
FROM (SELECT DISTINCT plant_id, source_key FROM generation)
JOIN (SELECT plant_id, date_time FROM weather WHERE irradiation > 0.1) USING (plant_id)
LEFT JOIN generation AS reading USING (plant_id, source_key, date_time)
LEFT JOIN outage_readings AS outage USING (plant_id, source_key, date_time)
