SELECT plant_id, source_key, round(avg(ratio)::DECIMAL(38, 11), 4)::DOUBLE AS mean_ratio
FROM acdc_ratios
GROUP BY plant_id, source_key
