SELECT 'generation_profile' AS report, count(*) AS n_rows, count(DISTINCT plant_id) AS n_plants
FROM generation_profile
UNION ALL SELECT 'inverter_coverage', count(*), count(DISTINCT plant_id)
FROM inverter_coverage
UNION ALL SELECT 'plant_missing_timestamps', count(*), count(DISTINCT plant_id)
FROM plant_missing_timestamps
UNION ALL SELECT 'plant_missing_by_day', count(*), count(DISTINCT plant_id)
FROM plant_missing_by_day
UNION ALL SELECT 'plant_missing_day_night', count(*), count(DISTINCT plant_id)
FROM plant_missing_day_night
UNION ALL SELECT 'inverter_missing_intervals', count(*), count(DISTINCT plant_id)
FROM inverter_missing_intervals
UNION ALL SELECT 'longest_gaps', count(*), count(DISTINCT plant_id)
FROM longest_gaps
UNION ALL SELECT 'weather_profile', count(*), count(DISTINCT plant_id)
FROM weather_profile
UNION ALL SELECT 'time_range_alignment', count(*), count(DISTINCT plant_id)
FROM time_range_alignment
UNION ALL SELECT 'weather_missing', count(*), count(DISTINCT plant_id)
FROM weather_missing
UNION ALL SELECT 'weather_ranges', count(*), count(DISTINCT plant_id)
FROM weather_ranges
UNION ALL SELECT 'frozen_sensors', count(*), count(DISTINCT plant_id)
FROM frozen_sensors
UNION ALL SELECT 'readings_without_weather', count(*), count(DISTINCT plant_id)
FROM readings_without_weather
UNION ALL SELECT 'negative_values', count(*), count(DISTINCT plant_id)
FROM negative_values
UNION ALL SELECT 'power_without_sun', count(*), count(DISTINCT plant_id)
FROM power_without_sun
UNION ALL SELECT 'zero_output_by_inverter', count(*), count(DISTINCT plant_id)
FROM zero_output_by_inverter
UNION ALL SELECT 'zero_output_by_plant', count(*), count(DISTINCT plant_id)
FROM zero_output_by_plant
UNION ALL SELECT 'acdc_ratio_distribution', count(*), count(DISTINCT plant_id)
FROM acdc_ratio_distribution
UNION ALL SELECT 'acdc_ratio_by_inverter', count(*), count(DISTINCT plant_id)
FROM acdc_ratio_by_inverter
UNION ALL SELECT 'acdc_ratio_after_rescale', count(*), count(DISTINCT plant_id)
FROM acdc_ratio_after_rescale
UNION ALL SELECT 'total_counter_integrity', count(*), count(DISTINCT plant_id)
FROM total_counter_integrity
UNION ALL SELECT 'daily_counter_drops', count(*), count(DISTINCT plant_id)
FROM daily_counter_drops
UNION ALL SELECT 'energy_vs_counter', count(*), count(DISTINCT plant_id)
FROM energy_vs_counter
UNION ALL SELECT 'counter_across_long_gaps', count(*), count(DISTINCT plant_id)
FROM counter_across_long_gaps
UNION ALL SELECT 'peer_energy', count(*), count(DISTINCT plant_id)
FROM peer_energy
