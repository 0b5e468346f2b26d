WITH totals AS (
    SELECT
        plant_id,
        source_key,
        count(*) FILTER (pr_valid) AS valid_days,
        sum(energy_kwh) FILTER (pr_valid) AS energy_valid_kwh,
        sum(insolation_kwh_m2) FILTER (pr_valid) AS insolation_valid,
        sum(energy_kwh) AS energy_total_kwh,
        sum(sunny_intervals_up) AS up,
        sum(sunny_intervals_down) AS down
    FROM kpi_daily
    GROUP BY plant_id, source_key
    HAVING bool_or(pr_valid)
),
figures AS (
    SELECT
        plant_id,
        source_key,
        valid_days,
        energy_valid_kwh,
        insolation_valid,
        capacity_kwp,
        capacity_own_kwp,
        energy_valid_kwh / nullif(capacity_kwp * insolation_valid, 0) AS pr,
        energy_valid_kwh / nullif(capacity_kwp, 0) / valid_days AS specific_yield_per_day,
        energy_total_kwh,
        up / nullif(up + down, 0) AS availability,
        down / 4 AS downtime_hours,
        efficiency
    FROM totals
    JOIN inverter_capacity USING (plant_id, source_key)
    LEFT JOIN inverter_efficiency USING (plant_id, source_key)
)
SELECT
    *,
    rank() OVER (PARTITION BY plant_id ORDER BY round(pr, 9) DESC NULLS LAST) AS pr_rank,
    rank() OVER (PARTITION BY plant_id ORDER BY round(availability, 9) DESC NULLS LAST)
        AS availability_rank,
    pr IS NOT NULL AND row_number() OVER weakest_first <= 5 AS is_bottom_5
FROM figures
WINDOW weakest_first AS (PARTITION BY plant_id ORDER BY round(pr, 9) NULLS LAST, source_key)
