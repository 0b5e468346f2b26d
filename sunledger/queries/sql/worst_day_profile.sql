SELECT
    plant_id,
    source_key,
    date_time,
    expected_kw,
    ac_power,
    (expected_kw > ac_power) IS TRUE AS below_expected
FROM expected_power
JOIN (
    SELECT plant_id, source_key, day
    FROM expected_daily
    WHERE complete
    ORDER BY round(downtime_loss_kwh, 6) DESC, plant_id, source_key, day
    LIMIT 1
) USING (plant_id, source_key)
WHERE date_time::DATE = day
