WITH both_tables AS (
    SELECT plant_id, date_time, source_key, ac_power FROM generation
    UNION ALL BY NAME
    SELECT plant_id, date_time, irradiation FROM weather
),
days AS (
    SELECT
        plant_id,
        date_time::DATE AS day,
        sum(ac_power / 4) AS produced,
        sum(irradiation / 4) AS received,
        count(source_key) AS inverter_rows,
        count(*) - count(source_key) AS weather_rows
    FROM both_tables
    GROUP BY ALL
),
sizes AS (
    SELECT plant_id, n_inverters AS n_labels FROM generation_profile
)
SELECT
    plant_id,
    day,
    round(produced::DECIMAL(38, 7), 0)::DOUBLE AS energy_kwh,
    round(received::DECIMAL(38, 9), 2)::DOUBLE AS insolation_kwh_m2,
    round((produced / nullif(capacity_mwp * 1000 * received, 0))::DECIMAL(38, 10), 3)::DOUBLE
        AS pr,
    weather_rows >= 87 AND inverter_rows * 10 >= 9 * 96 * n_labels AS complete_day
FROM days
JOIN kpi_plant USING (plant_id)
JOIN sizes USING (plant_id)
WHERE inverter_rows > 0 AND weather_rows > 0
