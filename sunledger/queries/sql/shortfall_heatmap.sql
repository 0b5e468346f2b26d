SELECT
    plant_id,
    source_key,
    day,
    least(greatest(1 - pi_total, 0), 1) AS shortfall,
    dense_rank() OVER (PARTITION BY plant_id ORDER BY round(mean_pi, 9), source_key)
        AS inverter_position
FROM (
    SELECT *, avg(pi_total) OVER (PARTITION BY plant_id, source_key) AS mean_pi
    FROM expected_daily
    WHERE complete AND pi_total IS NOT NULL
)
