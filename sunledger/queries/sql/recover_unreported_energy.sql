WITH readings AS (
    SELECT plant_id, source_key, date_time, coalesce(ac_power, 0) AS kw FROM generation
),
lost AS (
    SELECT gap.*, later.date_time AS resumed
    FROM data_gaps AS gap
    ASOF JOIN readings AS later
        ON later.plant_id = gap.plant_id
        AND later.source_key = gap.source_key
        AND gap_end < later.date_time
    WHERE classification = 'data_loss_energy_recorded'
),
amounts AS (
    SELECT
        *,
        (
            SELECT sum(kw / 4) FROM readings
            WHERE plant_id = lost.plant_id
                AND source_key = lost.source_key
                AND date_time BETWEEN gap_start AND resumed
        ) AS reported_kwh,
        hours * (SELECT max(kw) FROM readings WHERE plant_id = lost.plant_id) AS most_kwh,
        unnest(generate_series(gap_start, gap_end, INTERVAL 15 MINUTE)) AS date_time
    FROM lost
),
weighted AS (
    SELECT
        amounts.*,
        greatest(coalesce(irradiation, 0), 0) AS sun,
        sum(sun) OVER (PARTITION BY plant_id, amounts.source_key, gap_start) AS gap_sun
    FROM amounts
    LEFT JOIN weather USING (plant_id, date_time)
),
booked AS (
    SELECT plant_id, source_key, date_time, kw / 4 AS measured, NULL AS recovered FROM readings
    UNION ALL
    SELECT
        plant_id,
        source_key,
        date_time,
        0,
        greatest(least(counter_increase_kwh - reported_kwh, most_kwh), 0) * CASE
            WHEN gap_sun > 0 THEN sun / gap_sun
            WHEN date_time::TIME BETWEEN '06:00' AND '18:30' THEN 1 / daylight_intervals
            ELSE 0
        END
    FROM weighted
)
SELECT
    plant_id,
    source_key,
    date_time::DATE AS day,
    sum(measured) AS measured_kwh,
    count(recovered) AS unreported_intervals,
    coalesce(sum(recovered), 0) AS recovered_kwh,
    measured_kwh + recovered_kwh AS energy_kwh
FROM booked
GROUP BY plant_id, source_key, day
