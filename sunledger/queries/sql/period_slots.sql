-- Every quarter hour from the first to the last day of generation.
SELECT date_time, date_time::TIME BETWEEN '06:00' AND '18:30' AS daylight
FROM (
    SELECT unnest(generate_series(
        min(date_time)::DATE::TIMESTAMP,
        max(date_time)::DATE + INTERVAL '23 hours 45 minutes',
        INTERVAL 15 MINUTE
    )) AS date_time
    FROM generation
)
