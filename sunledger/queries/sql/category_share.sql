SELECT
    plant_id,
    category,
    count(*) AS intervals,
    round((100 * count(*) / plant_intervals)::DECIMAL(38, 9), 2)::DOUBLE AS share_pct
FROM expected_power
JOIN (SELECT plant_id, count(*) AS plant_intervals FROM expected_power GROUP BY ALL)
    USING (plant_id)
GROUP BY plant_id, category, plant_intervals
