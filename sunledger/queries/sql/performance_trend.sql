SELECT
    plant_id,
    source_key,
    count(*) AS n_days,
    min(day) AS first_day,
    max(day) AS last_day,
    regr_slope(pi_running, elapsed) AS slope_per_day,
    regr_intercept(pi_running, elapsed) AS fitted_first_pi,
    fitted_first_pi + slope_per_day * max(elapsed) AS fitted_last_pi
FROM (
    SELECT *, day - min(day) OVER (PARTITION BY plant_id, source_key) AS elapsed
    FROM expected_daily
    WHERE complete AND pi_running IS NOT NULL
)
GROUP BY plant_id, source_key
HAVING count(*) >= 3
