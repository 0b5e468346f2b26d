SELECT * EXCLUDE (sunny_intervals_up, sunny_intervals_down, availability)
FROM kpi_daily
