SELECT
    plant_id,
    raw_median_ratio,
    coalesce(listed.scale_factor, 1) AS scale_factor,
    raw_median_ratio * coalesce(listed.scale_factor, 1) BETWEEN 0.95 AND 0.99 AS plausible,
    (
        SELECT min(pow(10, exponent))
        FROM range(-30, 31) AS exponents(exponent)
        WHERE raw_median_ratio * pow(10, exponent) BETWEEN 0.95 AND 0.99
    ) AS suggested_factor
FROM (
    SELECT plant_id, median(ratio) AS raw_median_ratio
    FROM acdc_ratios
    WHERE ratio IS NOT NULL
    GROUP BY plant_id
)
LEFT JOIN dc_scale_factors AS listed USING (plant_id)
