WITH down AS (
    SELECT
        *,
        (date_time - lag(date_time) OVER (PARTITION BY plant_id, source_key ORDER BY date_time)
            <= INTERVAL 15 MINUTE) IS NOT TRUE AS is_start
    FROM expected_power
    WHERE category = 'downtime'
),
dated AS (
    SELECT
        *,
        max(date_time) FILTER (is_start) OVER (PARTITION BY plant_id, source_key ORDER BY date_time)
            AS event_start
    FROM down
)
SELECT
    plant_id,
    source_key,
    event_start,
    max(date_time) AS event_end,
    count(*) AS n_intervals,
    count(*) FILTER (from_gap) AS silent_intervals,
    coalesce(sum(shortfall_kwh), 0) AS lost_kwh
FROM dated
GROUP BY plant_id, source_key, event_start
