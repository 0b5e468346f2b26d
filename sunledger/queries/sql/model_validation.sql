WITH predictions AS (
    SELECT
        plant_id,
        day,
        ac_power,
        unnest(['physics', 'regression']) AS model,
        unnest([-0.004::DOUBLE, gamma_estimate]) AS gamma,
        ac_power - unnest([expected_kw, b1 * x1 + b2 * x2]) AS miss
    FROM regression_rows
    JOIN holdout_days USING (plant_id, day)
    JOIN regression_fits USING (plant_id)
    WHERE is_test AND purpose = 'holdout'
)
SELECT
    plant_id,
    model,
    count(*) AS n_test,
    avg(abs(miss)) AS mae_kw,
    avg(abs(miss)) / avg(ac_power) AS nmae,
    avg(miss) AS bias_kw,
    CASE WHEN count(DISTINCT ac_power) > 1 THEN 1 - avg(miss ^ 2) / var_pop(ac_power) END AS r2,
    gamma AS gamma_estimate,
    count(DISTINCT day) AS n_test_days,
    array_to_string(list_sort(list(DISTINCT day)), ',') AS test_days
FROM predictions
GROUP BY plant_id, model, gamma
