SELECT plant_id, source_key, date_time, expected_kw, ac_power
FROM healthy_readings
JOIN (
    SELECT plant_id, min(source_key) AS source_key FROM kpi_inverter WHERE pr_rank = 1 GROUP BY ALL
) USING (plant_id, source_key)
