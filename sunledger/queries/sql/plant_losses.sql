SELECT
    plant_id,
    round(sum(expected_mwh)::DECIMAL(38, 7), 0)::DOUBLE AS expected_mwh,
    round(sum(actual_mwh)::DECIMAL(38, 7), 0)::DOUBLE AS actual_mwh,
    round(sum(downtime_loss_mwh)::DECIMAL(38, 8), 1)::DOUBLE AS downtime_mwh,
    round(sum(underperformance_mwh)::DECIMAL(38, 8), 1)::DOUBLE AS underperformance_mwh,
    round(sum(clipping_loss_mwh)::DECIMAL(38, 8), 1)::DOUBLE AS clipping_mwh,
    round(sum(total_loss_mwh)::DECIMAL(38, 8), 1)::DOUBLE AS total_loss_mwh,
    round((100 * sum(total_loss_mwh) / nullif(sum(expected_mwh), 0))::DECIMAL(38, 8), 1)::DOUBLE
        AS loss_pct_of_expected
FROM expected_inverter
GROUP BY plant_id
