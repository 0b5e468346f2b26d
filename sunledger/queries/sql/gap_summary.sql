SELECT
    plant_id,
    classification,
    count(*) AS events,
    sum(n_intervals)::BIGINT AS intervals,
    sum(daylight_intervals)::BIGINT AS daylight_intervals
FROM data_gaps
GROUP BY plant_id, classification
