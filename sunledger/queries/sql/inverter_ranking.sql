SELECT
    plant_id,
    source_key,
    round((100 * pr)::DECIMAL(38, 8), 1)::DOUBLE AS pr_pct,
    pr_rank,
    round((100 * availability)::DECIMAL(38, 8), 1)::DOUBLE AS availability_pct,
    availability_rank
FROM kpi_inverter
