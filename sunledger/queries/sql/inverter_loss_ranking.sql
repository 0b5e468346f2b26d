SELECT
    plant_id,
    rank() OVER (PARTITION BY plant_id ORDER BY round(losses.total_loss_mwh, 9) DESC) AS loss_rank,
    source_key,
    round(total_loss_mwh::DECIMAL(38, 8), 1)::DOUBLE AS total_loss_mwh,
    round(downtime_loss_mwh::DECIMAL(38, 8), 1)::DOUBLE AS downtime_mwh,
    round(underperformance_mwh::DECIMAL(38, 8), 1)::DOUBLE AS underperformance_mwh,
    round(median_pi_running::DECIMAL(38, 10), 3)::DOUBLE AS median_pi_running,
    sustained_days
FROM expected_inverter AS losses
