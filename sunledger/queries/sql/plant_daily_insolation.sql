SELECT
    plant_id,
    date_time::DATE AS day,
    round(sum(irradiation / 4)::DECIMAL(38, 9), 2)::DOUBLE AS insolation_kwh_m2
FROM weather
GROUP BY ALL
