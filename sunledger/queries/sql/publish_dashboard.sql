SELECT 'kpi_daily' AS dataset, count(*) AS n_rows, count(DISTINCT plant_id) AS n_plants
FROM kpi_daily
UNION ALL SELECT 'kpi_inverter', count(*), count(DISTINCT plant_id)
FROM kpi_inverter
UNION ALL SELECT 'kpi_plant', count(*), count(DISTINCT plant_id)
FROM kpi_plant
UNION ALL SELECT 'expected_daily', count(*), count(DISTINCT plant_id)
FROM expected_daily
UNION ALL SELECT 'expected_inverter', count(*), count(DISTINCT plant_id)
FROM expected_inverter
UNION ALL SELECT 'plant_daily_energy', count(*), count(DISTINCT plant_id)
FROM plant_daily_energy
UNION ALL SELECT 'plant_daily_insolation', count(*), count(DISTINCT plant_id)
FROM plant_daily_insolation
UNION ALL SELECT 'plant_daily_pr', count(*), count(DISTINCT plant_id)
FROM plant_daily_pr
UNION ALL SELECT 'plant_comparison', count(*), count(DISTINCT plant_id)
FROM plant_comparison
UNION ALL SELECT 'inverter_ranking', count(*), count(DISTINCT plant_id)
FROM inverter_ranking
UNION ALL SELECT 'bottom_inverters', count(*), count(DISTINCT plant_id)
FROM bottom_inverters
UNION ALL SELECT 'pr_vs_plant_average', count(*), count(DISTINCT plant_id)
FROM pr_vs_plant_average
UNION ALL SELECT 'model_accuracy', count(*), count(DISTINCT plant_id)
FROM model_accuracy
UNION ALL SELECT 'category_share', count(*), count(DISTINCT plant_id)
FROM category_share
UNION ALL SELECT 'plant_loss_report', count(*), count(DISTINCT plant_id)
FROM plant_losses
UNION ALL SELECT 'inverter_loss_ranking', count(*), count(DISTINCT plant_id)
FROM inverter_loss_ranking
UNION ALL SELECT 'plant_daily_pi', count(*), count(DISTINCT plant_id)
FROM plant_daily_pi
UNION ALL SELECT 'sustained_periods', count(*), count(DISTINCT plant_id)
FROM sustained_periods
UNION ALL SELECT 'model_fit_points', count(*), count(DISTINCT plant_id)
FROM model_fit_points
UNION ALL SELECT 'worst_day_profile', count(*), count(DISTINCT plant_id)
FROM worst_day_profile
UNION ALL SELECT 'shortfall_heatmap', count(*), count(DISTINCT plant_id)
FROM shortfall_heatmap
