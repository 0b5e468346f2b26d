SELECT
    flags.* EXCLUDE (clean_rows),
    clean_rows / n_rows AS clean_share,
    sum(clean_rows) OVER () / sum(n_rows) OVER () AS fleet_clean_share,
    (SELECT count(*) FROM data_gaps WHERE plant_id = flags.plant_id) AS gap_events,
    (SELECT count(*) FROM missing_intervals WHERE plant_id = flags.plant_id) AS missing_intervals
FROM flag_summary AS flags
