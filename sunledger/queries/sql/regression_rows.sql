-- The healthy readings with the two features of the regression.
SELECT *, date_time::DATE AS day, irradiation AS x1, irradiation * (module_temperature - 25) AS x2
FROM healthy_readings
