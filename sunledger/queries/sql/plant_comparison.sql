SELECT
    plant_id,
    round(capacity_mwp::DECIMAL(38, 8), 1)::DOUBLE AS capacity_mwp,
    round(energy_total_mwh::DECIMAL(38, 7), 0)::DOUBLE AS energy_mwh,
    round((100 * pr)::DECIMAL(38, 8), 1)::DOUBLE AS pr_pct,
    round((100 * availability)::DECIMAL(38, 8), 1)::DOUBLE AS availability_pct,
    round(downtime_hours::DECIMAL(38, 7), 0)::DOUBLE AS downtime_hours
FROM kpi_plant
