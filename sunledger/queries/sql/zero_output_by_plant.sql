SELECT
    plant_id,
    count(*) AS zero_output_intervals,
    count(DISTINCT source_key) AS inverters_affected
FROM generation_clean
WHERE flag_zero_output_in_sun
GROUP BY plant_id
