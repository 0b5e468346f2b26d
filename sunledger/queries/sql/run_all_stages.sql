SELECT 'generation_clean' AS table_name, count(*) AS n_rows, count(DISTINCT plant_id) AS n_plants
FROM generation_clean
UNION ALL SELECT 'data_gaps', count(*), count(DISTINCT plant_id)
FROM data_gaps
UNION ALL SELECT 'kpi_daily', count(*), count(DISTINCT plant_id)
FROM kpi_daily
UNION ALL SELECT 'kpi_inverter', count(*), count(DISTINCT plant_id)
FROM kpi_inverter
UNION ALL SELECT 'kpi_plant', count(*), count(DISTINCT plant_id)
FROM kpi_plant
UNION ALL SELECT 'expected_power', count(*), count(DISTINCT plant_id)
FROM expected_power
UNION ALL SELECT 'expected_daily', count(*), count(DISTINCT plant_id)
FROM expected_daily
UNION ALL SELECT 'expected_inverter', count(*), count(DISTINCT plant_id)
FROM expected_inverter
UNION ALL SELECT 'model_validation', count(*), count(DISTINCT plant_id)
FROM model_validation
