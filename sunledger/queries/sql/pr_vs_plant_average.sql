SELECT
    plant_id,
    source_key,
    round((100 * pr)::DECIMAL(38, 8), 1)::DOUBLE AS pr_pct,
    round((100 * mean_pr)::DECIMAL(38, 8), 1)::DOUBLE AS plant_avg_pr_pct,
    round((100 * (pr - mean_pr))::DECIMAL(38, 8), 1)::DOUBLE AS diff_pct_points
FROM kpi_inverter
JOIN (SELECT plant_id, avg(pr) AS mean_pr FROM kpi_inverter GROUP BY plant_id) USING (plant_id)
