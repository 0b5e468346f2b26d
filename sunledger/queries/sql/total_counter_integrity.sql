SELECT
    plant_id,
    sum(falls)::BIGINT AS total_decreases,
    count(*) FILTER (falls > 0) AS inverters_affected,
    sum(zeros)::BIGINT AS total_is_zero,
    round(max(highest)::DECIMAL(38, 7), 0)::DOUBLE AS max_total_kwh
FROM (
    SELECT
        plant_id,
        count(*) FILTER (total_yield < previous_total) AS falls,
        count(*) FILTER (total_yield = 0) AS zeros,
        max(total_yield) AS highest
    FROM reading_steps
    GROUP BY plant_id, source_key
)
GROUP BY plant_id
