SELECT
    plant_id,
    source_key,
    sustained_days,
    round(median_pi_running::DECIMAL(38, 10), 3)::DOUBLE AS median_pi_running
FROM expected_inverter
WHERE sustained_days > 0
