"""Data-quality audits of the raw tables. Each takes the shared ``Evidence`` and returns a report."""

from sunledger.operators.audits import counters, coverage, power, sensors
from sunledger.operators.audits.evidence import Evidence

# The audit suite that runs after every load.
POST_LOAD_AUDITS = [
    coverage.generation_profile,
    coverage.inverter_coverage,
    coverage.plant_missing_timestamps,
    coverage.plant_missing_by_day,
    coverage.plant_missing_day_night,
    coverage.inverter_missing_intervals,
    coverage.longest_gaps,
    sensors.weather_profile,
    sensors.time_range_alignment,
    sensors.weather_missing,
    sensors.weather_ranges,
    sensors.frozen_sensors,
    sensors.readings_without_weather,
    power.negative_values,
    power.power_without_sun,
    power.zero_output_by_inverter,
    power.zero_output_by_plant,
    power.acdc_ratio_distribution,
    power.acdc_ratio_by_inverter,
    power.acdc_ratio_after_rescale,
    counters.total_counter_integrity,
    counters.daily_counter_drops,
    counters.energy_vs_counter,
    counters.counter_across_long_gaps,
    counters.peer_energy,
]

__all__ = ["POST_LOAD_AUDITS", "Evidence", "counters", "coverage", "power", "sensors"]
