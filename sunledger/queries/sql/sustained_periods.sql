-- A period starts on a sustained day that follows none, and takes the days up to the next start.
WITH sustained AS (
    SELECT plant_id, source_key, day FROM expected_daily WHERE sustained_underperformance
),
starts AS (
    SELECT plant_id, source_key, day AS period_start FROM sustained
    EXCEPT
    SELECT plant_id, source_key, day + 1 FROM sustained
)
SELECT starts.*, max(day) AS period_end, count(*) AS low_pi_days
FROM sustained
ASOF JOIN starts
    ON starts.plant_id = sustained.plant_id
    AND starts.source_key = sustained.source_key
    AND day >= period_start
GROUP BY ALL
