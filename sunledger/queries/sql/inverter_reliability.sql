-- Down intervals belong to one stop if the same number of up intervals came before them.
SELECT
    plant_id,
    source_key,
    count(DISTINCT ups_so_far) FILTER (state = 'down') AS stops,
    count(*) FILTER (state = 'up') / 4 AS up_hours,
    count(*) FILTER (state = 'down') / 4 AS down_hours,
    up_hours / nullif(stops, 0) AS hours_between_stops,
    down_hours / nullif(stops, 0) AS hours_to_recover
FROM (
    SELECT
        *,
        count(*) FILTER (state = 'up') OVER (PARTITION BY plant_id, source_key ORDER BY date_time)
            AS ups_so_far
    FROM interval_status
    WHERE state <> 'excluded'
)
GROUP BY plant_id, source_key
