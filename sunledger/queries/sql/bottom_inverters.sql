SELECT
    plant_id,
    row_number() OVER (PARTITION BY plant_id ORDER BY round(pr, 9), source_key) AS worst_position,
    source_key,
    pr_pct,
    availability_pct,
    round(downtime_hours::DECIMAL(38, 8), 1)::DOUBLE AS downtime_hours
FROM kpi_inverter
JOIN inverter_ranking USING (plant_id, source_key)
WHERE is_bottom_5
