SELECT
    row_number() OVER (ORDER BY round(losses.total_loss_mwh, 9) DESC, plant_id, source_key)
        AS loss_position,
    plant_id,
    source_key,
    round(expected_mwh::DECIMAL(38, 9), 2)::DOUBLE AS expected_mwh,
    round(actual_mwh::DECIMAL(38, 9), 2)::DOUBLE AS actual_mwh,
    round(downtime_loss_mwh::DECIMAL(38, 9), 2)::DOUBLE AS downtime_loss_mwh,
    round(clipping_loss_mwh::DECIMAL(38, 9), 2)::DOUBLE AS clipping_loss_mwh,
    round(underperformance_mwh::DECIMAL(38, 9), 2)::DOUBLE AS underperformance_mwh,
    round(total_loss_mwh::DECIMAL(38, 9), 2)::DOUBLE AS total_loss_mwh,
    round(median_pi_running::DECIMAL(38, 9), 2)::DOUBLE AS median_pi_running,
    sustained_days
FROM expected_inverter AS losses
QUALIFY loss_position <= 10
