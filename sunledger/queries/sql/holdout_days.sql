SELECT
    plant_id,
    day,
    count(*) AS n_readings,
    count(*) OVER (PARTITION BY plant_id) AS n_days,
    n_days * 3 // 10 AS n_test_days,
    row_number() OVER (PARTITION BY plant_id ORDER BY md5(concat_ws(':', 42, plant_id, day)))
        <= n_test_days AS is_test
FROM regression_rows
GROUP BY plant_id, day
