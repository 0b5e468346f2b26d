SELECT
    plant_id,
    source_key,
    date_time,
    CASE WHEN flag_power_without_sun THEN 'power_without_sun' ELSE 'zero_output_in_sun' END
        AS alert,
    ac_power,
    irradiation
FROM generation_clean
WHERE flag_power_without_sun OR flag_zero_output_in_sun
