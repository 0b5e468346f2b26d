SELECT
    test.plant_id,
    day,
    coalesce(n_rows, 0) AS n_train,
    count(*) AS n_test,
    b1,
    b2,
    avg(abs(ac_power - (b1 * x1 + b2 * x2))) AS regression_mae_kw,
    avg(abs(ac_power - expected_kw)) AS physics_mae_kw
FROM regression_rows AS test
LEFT JOIN regression_fits AS fit ON fit.plant_id = test.plant_id AND held_out = day
GROUP BY ALL
