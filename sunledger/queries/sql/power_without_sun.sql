SELECT
    plant_id,
    hour(date_time)::INTEGER AS hour,
    count(*) AS n_rows,
    round(max(ac_power)::DECIMAL(38, 8), 1)::DOUBLE AS max_ac_kw
FROM generation_clean
WHERE flag_power_without_sun
GROUP BY ALL
