-- One line per plant across validation, KPIs and losses.
SELECT
    plant_id,
    n_rows AS n_readings,
    clean_rows AS clean_readings,
    (SELECT count(*) FROM data_gaps WHERE plant_id = flags.plant_id) AS gap_events,
    capacity_mwp,
    pr,
    availability,
    expected_mwh,
    actual_mwh,
    total_loss_mwh
FROM flag_summary AS flags
LEFT JOIN kpi_plant USING (plant_id)
LEFT JOIN (
    SELECT
        plant_id,
        sum(expected_mwh) AS expected_mwh,
        sum(actual_mwh) AS actual_mwh,
        sum(total_loss_mwh) AS total_loss_mwh
    FROM expected_inverter
    GROUP BY plant_id
) USING (plant_id)
