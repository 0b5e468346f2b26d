SELECT
    plant_id,
    source_key,
    unnest(generate_series(gap_start, gap_end, INTERVAL 15 MINUTE)) AS date_time,
    0::DOUBLE AS ac_power
FROM data_gaps
WHERE classification = 'possible_outage'
