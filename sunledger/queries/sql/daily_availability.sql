SELECT
    plant_id,
    source_key,
    date_time::DATE AS day,
    count(*) FILTER (state = 'up') AS sunny_intervals_up,
    count(*) FILTER (state = 'down') AS sunny_intervals_down,
    sunny_intervals_up / nullif(sunny_intervals_up + sunny_intervals_down, 0) AS availability
FROM interval_status
SEMI JOIN sunny_intervals USING (plant_id, source_key, date_time)
GROUP BY plant_id, source_key, day
