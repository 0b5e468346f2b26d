SELECT
    plant_id,
    source_key,
    date_time,
    irradiation,
    module_temperature,
    ac_power,
    capacity_kwp_per_inverter * irradiation * (1 - 0.004 * (module_temperature - 25)) * efficiency
        AS expected_kw,
    ac_power / nullif(expected_kw, 0) AS performance_index,
    CASE
        WHEN ac_power = 0 THEN 'downtime'
        WHEN expected_kw > ac_power
            AND ac_power >= 0.98 * max(ac_power) OVER (PARTITION BY plant_id) THEN 'clipping'
        ELSE 'running'
    END AS category,
    (expected_kw - ac_power) / 4 AS shortfall_kwh,
    from_gap
FROM sunny_intervals
LEFT JOIN kpi_plant USING (plant_id)
WHERE module_temperature IS NOT NULL
