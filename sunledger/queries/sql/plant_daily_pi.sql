SELECT
    plant_id,
    day,
    round((sum(actual_kwh) / nullif(sum(expected_kwh), 0))::DECIMAL(38, 10), 3)::DOUBLE
        AS performance_index,
    round(sum(downtime_loss_kwh)::DECIMAL(38, 7), 0)::DOUBLE AS downtime_kwh,
    count(*) AS inverters
FROM expected_daily
WHERE complete
GROUP BY ALL
