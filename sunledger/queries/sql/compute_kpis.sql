SELECT
    plant_id,
    n_inverters,
    capacity_mwp,
    energy_total_mwh,
    availability,
    pr,
    (SELECT count(*) FROM kpi_daily WHERE plant_id = plant.plant_id) AS inverter_days,
    pr_min,
    pr_median,
    pr_max
FROM kpi_plant AS plant
JOIN pr_range USING (plant_id)
