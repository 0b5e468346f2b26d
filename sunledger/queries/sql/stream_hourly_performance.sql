SELECT
    plant_id,
    date_trunc('hour', date_time) AS hour_start,
    count(*) AS n_readings,
    count(*) FILTER (ac_power = 0) AS zero_readings,
    sum(ac_power / 4) AS actual_kwh,
    sum(expected_kw / 4) AS expected_kwh,
    actual_kwh / nullif(expected_kwh, 0) AS performance_index
FROM expected_power
WHERE NOT from_gap AND ac_power IS NOT NULL AND expected_kw IS NOT NULL
GROUP BY plant_id, hour_start
