SELECT plant_id, count(*) AS generation_rows_without_weather
FROM generation
ANTI JOIN weather USING (plant_id, date_time)
GROUP BY plant_id
