SELECT
    plant_id,
    source_key,
    sum(expected_kwh) / 1000 AS expected_mwh,
    sum(actual_kwh) / 1000 AS actual_mwh,
    sum(downtime_loss_kwh) / 1000 AS downtime_loss_mwh,
    sum(clipping_loss_kwh) / 1000 AS clipping_loss_mwh,
    sum(net_running_shortfall_kwh) / 1000 AS net_running_shortfall_mwh,
    sum(expected_running_kwh) / 1000 AS expected_running_mwh,
    count(*) FILTER (sustained_underperformance) AS sustained_days,
    greatest(net_running_shortfall_mwh - 0.03 * expected_running_mwh, 0) AS underperformance_mwh,
    median(pi_running) FILTER (complete) AS median_pi_running,
    downtime_loss_mwh + clipping_loss_mwh + underperformance_mwh AS total_loss_mwh
FROM expected_daily
GROUP BY plant_id, source_key
