SELECT
    plant_id,
    count(*) AS n_rows,
    min(date_time) AS first_reading,
    max(date_time) AS last_reading,
    count(DISTINCT source_key) AS n_inverters
FROM generation
GROUP BY plant_id
