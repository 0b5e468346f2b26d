SELECT
    date_time,
    plant_id,
    reading.source_key,
    reading.dc_power / coalesce(scale_factor, 1) AS dc_power,
    ac_power,
    daily_yield,
    total_yield,
    ambient_temperature,
    module_temperature,
    irradiation,
    reading.dc_power AS dc_power_raw,
    scale_factor IS NOT NULL AS flag_dc_rescaled,
    ac_power / 4 AS energy_kwh,
    irradiation IS NULL AS flag_no_weather,
    (irradiation = 0 AND ac_power > 0) IS TRUE AS flag_power_without_sun,
    (irradiation > 0.2 AND ac_power = 0) IS TRUE AS flag_zero_output_in_sun,
    (total_yield = 0 OR total_yield < previous_total) IS TRUE AS flag_counter_fault,
    NOT (flag_no_weather OR flag_power_without_sun OR flag_zero_output_in_sun) AS is_clean
FROM reading_steps AS reading
LEFT JOIN weather USING (plant_id, date_time)
LEFT JOIN dc_scale_factors USING (plant_id)
