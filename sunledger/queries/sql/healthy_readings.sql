SELECT plant_id, source_key, date_time, irradiation, module_temperature, ac_power, expected_kw
FROM expected_power
JOIN (
    SELECT plant_id, source_key
    FROM kpi_inverter
    QUALIFY 2 * pr_rank <= count(*) OVER (PARTITION BY plant_id) + 1
) USING (plant_id, source_key)
WHERE ac_power > 0
