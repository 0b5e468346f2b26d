SELECT
    plant_id,
    round(median(integrated)::DECIMAL(38, 7), 0)::DOUBLE AS median_ac_energy_kwh,
    round(median(counted)::DECIMAL(38, 7), 0)::DOUBLE AS median_daily_yield_kwh
FROM (
    SELECT plant_id, sum(ac_power / 4) AS integrated, max(daily_yield) AS counted
    FROM generation
    GROUP BY plant_id, source_key, date_time::DATE
)
GROUP BY plant_id
