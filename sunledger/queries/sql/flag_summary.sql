SELECT
    plant_id,
    count(*) AS n_rows,
    count(*) FILTER (flag_dc_rescaled) AS dc_rescaled,
    count(*) FILTER (flag_no_weather) AS no_weather,
    count(*) FILTER (flag_power_without_sun) AS power_without_sun,
    count(*) FILTER (flag_zero_output_in_sun) AS zero_output_in_sun,
    count(*) FILTER (flag_counter_fault) AS counter_fault,
    count(*) FILTER (is_clean) AS clean_rows
FROM generation_clean
GROUP BY plant_id
