SELECT
    plant_id,
    date_time::DATE AS day,
    sum(expected_kw) / 4 AS expected_kwh,
    sum(capacity_kwp_per_inverter * irradiation * efficiency) / 4 AS expected_at_25c_kwh,
    expected_at_25c_kwh - expected_kwh AS thermal_loss_kwh,
    sum(module_temperature * irradiation) / sum(irradiation) AS weighted_module_temperature
FROM expected_power
JOIN kpi_plant USING (plant_id)
WHERE expected_kw IS NOT NULL
GROUP BY plant_id, day
