SELECT
    plant_id,
    category,
    coalesce(sum(shortfall_kwh), 0) AS shortfall_kwh,
    coalesce(sum(shortfall_kwh) FILTER (eur_per_mwh IS NULL), 0) AS unpriced_kwh,
    coalesce(sum(shortfall_kwh * eur_per_mwh / 1000), 0) AS shortfall_eur
FROM expected_power
ASOF LEFT JOIN (SELECT * FROM power_prices WHERE eur_per_mwh IS NOT NULL) ON date_time >= valid_from
GROUP BY plant_id, category
