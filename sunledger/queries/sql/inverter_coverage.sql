SELECT
    plant_id,
    source_key,
    count(*) AS n_rows,
    (SELECT count(*) FROM period_slots) - count(*) AS missing_intervals
FROM generation
GROUP BY plant_id, source_key
