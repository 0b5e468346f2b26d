SELECT
    plant_id,
    count(*) FILTER (dc_power < 0) AS neg_dc,
    count(*) FILTER (ac_power < 0) AS neg_ac,
    count(*) FILTER (daily_yield < 0) AS neg_daily,
    count(*) FILTER (total_yield < 0) AS neg_total
FROM generation
GROUP BY plant_id
