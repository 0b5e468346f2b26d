SELECT
    plant_id,
    count(*) AS n_rows,
    round(quantile_cont(ratio, 0.5)::DECIMAL(38, 11), 4)::DOUBLE AS median_ratio,
    round(quantile_cont(ratio, 0.05)::DECIMAL(38, 11), 4)::DOUBLE AS p05_ratio,
    round(quantile_cont(ratio, 0.95)::DECIMAL(38, 11), 4)::DOUBLE AS p95_ratio,
    round(max(dc_power)::DECIMAL(38, 8), 1)::DOUBLE AS max_dc,
    round(max(ac_power)::DECIMAL(38, 8), 1)::DOUBLE AS max_ac
FROM acdc_ratios
GROUP BY plant_id
