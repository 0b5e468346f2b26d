SELECT plant_id, source_key, coalesce(sum(ac_power), 0) / sum(dc_power) AS efficiency
FROM generation_clean
WHERE dc_power > 0
GROUP BY plant_id, source_key
