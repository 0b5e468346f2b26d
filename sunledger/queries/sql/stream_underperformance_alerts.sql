-- Runs of low days, judged on reported readings alone.
WITH days AS (
    SELECT plant_id, source_key, date_time::DATE AS day, count(*) AS n_readings,
           coalesce(sum(ac_power) FILTER (category = 'running'), 0)
               / nullif(sum(expected_kw) FILTER (category = 'running'), 0) AS pi_running
    FROM expected_power
    WHERE NOT from_gap
    GROUP BY ALL
), low AS (
    SELECT *
    FROM days
    QUALIFY n_readings >= 0.9 * max(n_readings) OVER (PARTITION BY plant_id, day)
        AND pi_running < 0.9
), runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY plant_id, source_key ORDER BY day)::INT AS run
    FROM low
)
SELECT plant_id, source_key, min(day) AS period_start, max(day) AS period_end,
       count(*) AS low_pi_days, max(day) = (SELECT max(date_time)::DATE FROM generation) AS is_open
FROM runs
GROUP BY plant_id, source_key, run
HAVING count(*) >= 3
