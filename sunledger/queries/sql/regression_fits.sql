-- Every fit that is needed, from its own copy of the training rows.
WITH training AS (
    SELECT 'all days' AS purpose, NULL::DATE AS held_out, * FROM regression_rows
    UNION ALL
    SELECT 'holdout', NULL, *
    FROM regression_rows
    SEMI JOIN (SELECT * FROM holdout_days WHERE NOT is_test) USING (plant_id, day)
    UNION ALL
    SELECT 'fold', fold.day, sample.*
    FROM regression_rows AS sample
    JOIN holdout_days AS fold ON fold.plant_id = sample.plant_id AND fold.day <> sample.day
)
SELECT
    purpose,
    plant_id,
    held_out,
    count(*) AS n_rows,
    CASE
        WHEN sum(x1 * x2) ^ 2 < (1 - 1e-12) * sum(x1 * x1) * sum(x2 * x2)
        THEN sum(x1 * x1) * sum(x2 * x2) - sum(x1 * x2) ^ 2
    END AS determinant,
    (sum(x2 * x2) * sum(x1 * ac_power) - sum(x1 * x2) * sum(x2 * ac_power)) / determinant AS b1,
    (sum(x1 * x1) * sum(x2 * ac_power) - sum(x1 * x2) * sum(x1 * ac_power)) / determinant AS b2,
    b2 / nullif(b1, 0) AS gamma_estimate
FROM training
GROUP BY purpose, plant_id, held_out
