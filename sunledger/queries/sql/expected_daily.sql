WITH sums AS (
    SELECT
        plant_id,
        source_key,
        date_time::DATE AS day,
        coalesce(sum(expected_kw), 0) / 4 AS expected_kwh,
        coalesce(sum(ac_power), 0) / 4 AS actual_kwh,
        count(*) AS sunny_intervals,
        coalesce(sum(shortfall_kwh) FILTER (category = 'downtime'), 0) AS downtime_loss_kwh,
        coalesce(sum(shortfall_kwh) FILTER (category = 'clipping'), 0) AS clipping_loss_kwh,
        coalesce(sum(shortfall_kwh) FILTER (category = 'running'), 0) AS net_running_shortfall_kwh,
        coalesce(sum(expected_kw) FILTER (category = 'running'), 0) / 4 AS expected_running_kwh,
        coalesce(sum(ac_power) FILTER (category = 'running'), 0) / 4
            / nullif(expected_running_kwh, 0) AS pi_running,
        actual_kwh / nullif(expected_kwh, 0) AS pi_total,
        nullif(count(*) FILTER (NOT from_gap), 0) AS n_readings
    FROM expected_power
    GROUP BY plant_id, source_key, day
),
judged AS (
    SELECT
        *,
        (n_readings * 10 >= 9 * max(sunny_intervals) OVER (PARTITION BY plant_id, day)) IS TRUE
            AS complete,
        (complete AND pi_running < 0.9) IS TRUE AS low_pi_day
    FROM sums
),
numbered AS (
    SELECT
        *,
        day - (row_number() OVER (PARTITION BY plant_id, source_key, low_pi_day ORDER BY day))::INT
            AS run
    FROM judged
)
SELECT
    * EXCLUDE (run),
    low_pi_day AND count(*) OVER (PARTITION BY plant_id, source_key, low_pi_day, run) >= 3
        AS sustained_underperformance
FROM numbered
