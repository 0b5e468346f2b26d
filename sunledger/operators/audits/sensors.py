"""Audits of weather data completeness, plausibility and alignment with the inverter data.

Each plant has one sensor regardless of its size, so its weather is a single time series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.joins import broadcast_only_if_small
from sunledger.functions.numeric import holds
from sunledger.functions.series import find_gaps, with_lag_lead
from sunledger.operators.audits.coverage import count_missing_slots
from sunledger.operators.audits.evidence import Evidence
from sunledger.schemas import PLANT_KEY, PLANT_TIME_KEY


def weather_profile(evidence: Evidence) -> DataFrame:
    """Return the row count, time range, sensor count and missing interval count per plant."""
    return evidence.weather.groupBy(*PLANT_KEY).agg(
        F.count("*").alias("n_rows"),
        F.min("date_time").alias("first_reading"),
        F.max("date_time").alias("last_reading"),
        F.count_distinct("source_key").alias("n_sensors"),
        (evidence.n_slots - F.count("*")).alias("missing_intervals"),
    )


def time_range_alignment(evidence: Evidence) -> DataFrame:
    """Check whether each plant's inverter and weather data have the same start and end times."""
    generation = evidence.plants.select(
        *PLANT_KEY,
        F.col("first_reading").alias("generation_start"),
        F.col("last_reading").alias("generation_end"),
    )
    weather = evidence.weather.groupBy(*PLANT_KEY).agg(
        F.min("date_time").alias("weather_start"),
        F.max("date_time").alias("weather_end"),
    )
    same_start = holds(F.col("generation_start") == F.col("weather_start"))
    same_end = holds(F.col("generation_end") == F.col("weather_end"))
    return generation.join(weather, PLANT_KEY, "full").withColumns(
        {
            "start_matches": same_start,
            "end_matches": same_end,
            "aligned": same_start & same_end,
        }
    )


def weather_missing(evidence: Evidence) -> DataFrame:
    """Count the period's slots without a weather reading, for each plant with weather data."""
    grid = evidence.settings.grid
    return count_missing_slots(
        find_gaps(evidence.weather, PLANT_KEY, grid, evidence.period), grid
    )


def weather_ranges(evidence: Evidence) -> DataFrame:
    """Return the min and max of each measure and the null irradiation count per plant."""
    measures = {
        "ambient": "ambient_temperature",
        "module": "module_temperature",
        "irr": "irradiation",
    }
    min_max_exprs = [
        expr
        for suffix, name in measures.items()
        for expr in (
            F.min(name).alias(f"min_{suffix}"),
            F.max(name).alias(f"max_{suffix}"),
        )
    ]
    return evidence.weather.groupBy(*PLANT_KEY).agg(
        F.count("*").alias("n_rows"),
        *min_max_exprs,
        F.count_if(F.col("irradiation").isNull()).alias("null_irr"),
    )


def frozen_sensors(evidence: Evidence) -> DataFrame:
    """Count readings equal to both the previous and the next reading, per plant.

    Zero irradiation is excluded because it is expected at night.
    """

    def is_stuck(name: str) -> Column:
        return (F.col(name) == F.col(f"previous_{name}")) & (
            F.col(name) == F.col(f"next_{name}")
        )

    frozen_flags = {
        "frozen_module_temp": is_stuck("module_temperature"),
        "frozen_irradiation": is_stuck("irradiation") & (F.col("irradiation") > 0),
    }
    sensor_cols = ["module_temperature", "irradiation"]
    flagged = with_lag_lead(
        evidence.weather, PLANT_KEY, sensor_cols, sensor_cols
    ).withColumns(frozen_flags)
    return flagged.groupBy(*PLANT_KEY).agg(
        *[F.count_if(name).alias(name) for name in frozen_flags]
    )


def readings_without_weather(evidence: Evidence) -> DataFrame:
    """Count inverter readings with no matching weather row, for each plant that has any."""
    weather_keys = broadcast_only_if_small(evidence.weather.select(*PLANT_TIME_KEY))
    return (
        evidence.plant_times.join(weather_keys, PLANT_TIME_KEY, "left_anti")
        .groupBy(*PLANT_KEY)
        .agg(F.sum("n_rows").alias("generation_rows_without_weather"))
    )
