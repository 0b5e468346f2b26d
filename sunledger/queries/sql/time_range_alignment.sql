SELECT
    *,
    coalesce(generation_start = weather_start, false) AS start_matches,
    coalesce(generation_end = weather_end, false) AS end_matches,
    start_matches AND end_matches AS aligned
FROM (
    SELECT plant_id, min(date_time) AS generation_start, max(date_time) AS generation_end
    FROM generation
    GROUP BY plant_id
)
FULL JOIN (
    SELECT plant_id, min(date_time) AS weather_start, max(date_time) AS weather_end
    FROM weather
    GROUP BY plant_id
) USING (plant_id)
