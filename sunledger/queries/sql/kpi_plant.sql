SELECT
    plant_id,
    capacity_kwp AS capacity_kwp_per_inverter,
    sum(energy_total_kwh) / 1000 AS energy_total_mwh,
    avg(availability) AS availability,
    sum(downtime_hours) AS downtime_hours,
    avg(efficiency) AS efficiency,
    count(*) AS n_inverters,
    sum(energy_valid_kwh) / nullif(capacity_kwp * count(*) * avg(insolation_valid), 0) AS pr,
    capacity_kwp * count(*) / 1000 AS capacity_mwp
FROM kpi_inverter
GROUP BY plant_id, capacity_kwp
