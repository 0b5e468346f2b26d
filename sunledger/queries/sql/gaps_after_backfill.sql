SELECT
    gap.plant_id,
    gap.source_key,
    gap_start,
    gap_end,
    n_intervals,
    classification,
    count(message_id) AS filled_intervals,
    coalesce(sum(ac_power / 4), 0) AS recovered_kwh,
    CASE count(message_id) WHEN n_intervals THEN 'closed' WHEN 0 THEN 'open' ELSE 'partial' END
        AS status
FROM data_gaps AS gap
LEFT JOIN (SELECT * FROM latest_readings SEMI JOIN period_slots USING (date_time)) AS late
    ON late.plant_id = gap.plant_id
    AND late.source_key = gap.source_key
    AND late.date_time BETWEEN gap_start AND gap_end
GROUP BY gap.plant_id, gap.source_key, gap_start, gap_end, n_intervals, classification
