SELECT
    plant_id,
    count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (NOT was_stored) AS inserted,
    count(*) FILTER (was_stored AND was_sent AND differs) AS updated,
    count(*) FILTER (was_stored AND was_sent AND NOT differs) AS unchanged,
    count(*) AS rows_after,
    sum(energy_kwh) AS energy_after_kwh
FROM merged_readings
GROUP BY plant_id
