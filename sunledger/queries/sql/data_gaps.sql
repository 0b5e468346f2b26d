WITH numbered AS (
    SELECT
        *,
        epoch(date_time)
            - 900 * row_number() OVER (PARTITION BY plant_id, source_key ORDER BY date_time) AS run
    FROM missing_intervals
),
runs AS (
    SELECT
        plant_id,
        source_key,
        min(date_time) AS gap_start,
        max(date_time) AS gap_end,
        count(*) AS n_intervals,
        count(*) FILTER (daylight) AS daylight_intervals,
        count(*) / 4 AS hours,
        CASE
            WHEN NOT bool_or(plant_wide) THEN 'inverter'
            WHEN count(*) FILTER (plant_wide) * 1000 <= count(*) * 999 THEN 'mixed'
            ELSE 'plant_wide'
        END AS scope
    FROM numbered
    GROUP BY plant_id, source_key, run
)
SELECT
    runs.*,
    earlier.total_yield AS total_before,
    later.total_yield AS total_after,
    total_after - total_before AS counter_increase_kwh,
    CASE
        WHEN daylight_intervals = 0 THEN 'night_only_no_energy_impact'
        WHEN total_before > 0 AND total_after > total_before THEN 'data_loss_energy_recorded'
        WHEN total_before > 0 AND total_after = total_before THEN 'possible_outage'
        ELSE 'unknown'
    END AS classification
FROM runs
ASOF LEFT JOIN generation AS earlier
    ON earlier.plant_id = runs.plant_id
    AND earlier.source_key = runs.source_key
    AND gap_start > earlier.date_time
ASOF LEFT JOIN generation AS later
    ON later.plant_id = runs.plant_id
    AND later.source_key = runs.source_key
    AND gap_end < later.date_time
