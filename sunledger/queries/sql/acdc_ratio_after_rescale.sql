SELECT
    plant_id,
    scale_factor,
    round(median(ac_power / (dc_power / scale_factor))::DECIMAL(38, 11), 4)::DOUBLE
        AS median_ratio_after_fix
FROM acdc_ratios
JOIN dc_scale_factors USING (plant_id)
GROUP BY plant_id, scale_factor
