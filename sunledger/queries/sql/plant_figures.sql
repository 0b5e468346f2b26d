-- All of a plant's figures that periods, restatements and scenarios are compared on.
SELECT
    *,
    (
        SELECT coalesce(sum(n_intervals), 0)::BIGINT FROM data_gaps WHERE plant_id = own.plant_id
    ) AS missing_intervals
FROM plant_summary AS own
LEFT JOIN (
    SELECT
        plant_id,
        sum(downtime_loss_mwh) AS downtime_loss_mwh,
        sum(clipping_loss_mwh) AS clipping_loss_mwh,
        sum(underperformance_mwh) AS underperformance_mwh,
        sum(sustained_days)::BIGINT AS sustained_days
    FROM expected_inverter
    GROUP BY plant_id
) USING (plant_id)
