SELECT
    plant_id,
    count(*) AS n_rows,
    min(ambient_temperature) AS min_ambient,
    max(ambient_temperature) AS max_ambient,
    min(module_temperature) AS min_module,
    max(module_temperature) AS max_module,
    min(irradiation) AS min_irr,
    max(irradiation) AS max_irr,
    count(*) FILTER (irradiation IS NULL) AS null_irr
FROM weather
GROUP BY plant_id
