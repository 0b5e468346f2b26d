SELECT plant_id, min(pr) AS pr_min, median(pr) AS pr_median, max(pr) AS pr_max
FROM kpi_inverter
GROUP BY plant_id
