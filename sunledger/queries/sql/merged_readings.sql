-- Generation after the feed is merged into it, with what happened to each reading.
SELECT
    plant_id,
    source_key,
    date_time,
    old.plant_id IS NOT NULL AS was_stored,
    message_id IS NOT NULL AS was_sent,
    old.dc_power IS DISTINCT FROM new.dc_power
        OR old.ac_power IS DISTINCT FROM new.ac_power
        OR old.daily_yield IS DISTINCT FROM new.daily_yield
        OR old.total_yield IS DISTINCT FROM new.total_yield AS differs,
    coalesce(CASE WHEN was_sent THEN new.ac_power ELSE old.ac_power END, 0) / 4 AS energy_kwh
FROM generation AS old
FULL JOIN latest_readings AS new USING (plant_id, source_key, date_time)
