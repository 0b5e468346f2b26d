SELECT
    plant_id,
    source_key,
    count(*) AS zero_output_intervals,
    round((count(*) / 4)::DECIMAL(38, 8), 1)::DOUBLE AS zero_output_hours
FROM generation_clean
WHERE flag_zero_output_in_sun
GROUP BY plant_id, source_key
