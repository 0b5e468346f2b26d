SELECT
    plant_id,
    source_key,
    count(kwp) AS n_samples,
    median(kwp) AS capacity_own_kwp,
    median(median(kwp)) OVER (PARTITION BY plant_id) AS capacity_kwp
FROM (
    SELECT *, dc_power / nullif(irradiation * (1 - 0.004 * (module_temperature - 25)), 0) AS kwp
    FROM generation_clean
    WHERE is_clean AND irradiation >= 0.5 AND dc_power > 0
)
GROUP BY plant_id, source_key
