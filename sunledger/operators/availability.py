"""Availability: the fraction of sunny intervals in which an inverter was known to be producing.

An interval is up if the inverter produced power, and down if it reported zero or has no reading
during a possible outage. Anything else, such as a communication loss or a null, is excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import Period, day_of
from sunledger.functions.joins import attach
from sunledger.functions.series import with_lag_lead
from sunledger.operators.cleaning import join_weather
from sunledger.operators.gaps import (
    POSSIBLE_OUTAGE,
    expand_gaps,
    impute_outage_readings,
)
from sunledger.schemas import INVERTER_KEY, PLANT_KEY, PLANT_TIME_KEY, READING_KEY
from sunledger.settings import DEFAULTS, Settings

INTERVAL_COLUMNS = [*READING_KEY, "irradiation", "module_temperature", "ac_power"]


def is_sunny(settings: Settings = DEFAULTS) -> Column:
    return F.col("irradiation") > settings.sunny


def availability(up: Column, down: Column) -> Column:
    return F.try_divide(up, up + down)


def sunny_outages(
    gaps: DataFrame, weather: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute a zero reading, joined with weather, for each sunny slot of a possible outage."""
    sunny_weather = weather.filter(is_sunny(settings))
    imputed = join_weather(
        impute_outage_readings(gaps, settings), sunny_weather, "inner"
    )
    return imputed.select(*INTERVAL_COLUMNS)


def sunny_intervals(
    readings: DataFrame, outages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union all sunny readings with the ``sunny_outages`` rows, which are flagged ``from_gap``."""
    reported = readings.filter(is_sunny(settings)).select(*INTERVAL_COLUMNS)
    return reported.withColumn("from_gap", F.lit(False)).unionByName(
        outages.withColumn("from_gap", F.lit(True))
    )


def daily_availability(intervals: DataFrame) -> DataFrame:
    """Aggregate ``sunny_intervals`` into up/down counts and availability per inverter and day."""
    return (
        intervals.groupBy(*INVERTER_KEY, day_of())
        .agg(
            F.count_if(F.col("ac_power") > 0).alias("sunny_intervals_up"),
            F.count_if(F.col("ac_power") == 0).alias("sunny_intervals_down"),
        )
        .withColumn(
            "availability",
            availability(F.col("sunny_intervals_up"), F.col("sunny_intervals_down")),
        )
    )


def inverter_reliability(
    intervals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each inverter's stop count, and its MTBF and MTTR in sunny hours.

    The same availability can mean many brief trips or one long repair. A stop lasts until the
    inverter's next producing reading, so nights and excluded intervals don't split it.
    """
    valid_intervals = intervals.filter(F.col("ac_power") >= 0).withColumn(
        "is_up", F.col("ac_power") > 0
    )
    is_up = F.col("is_up")
    slot_hours = settings.grid.slot_hours
    stop_count = F.count_if(~is_up & F.coalesce("previous_is_up", F.lit(True)))
    up_hours = F.count_if(is_up) * slot_hours
    down_hours = F.count_if(~is_up) * slot_hours
    return (
        with_lag_lead(valid_intervals, INVERTER_KEY, ["is_up"])
        .groupBy(*INVERTER_KEY)
        .agg(
            stop_count.alias("stops"),
            up_hours.alias("up_hours"),
            down_hours.alias("down_hours"),
            F.try_divide(up_hours, stop_count).alias("hours_between_stops"),
            F.try_divide(down_hours, stop_count).alias("hours_to_recover"),
        )
    )


def classify_intervals(
    generation: DataFrame,
    gaps: DataFrame,
    weather: DataFrame,
    period: Period,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Classify every inverter as up, down or excluded at each sunny weather reading of its plant.

    This is the audit trail for the availability counts, including the excluded intervals. Every
    slot in the period is covered by a reading or by ``gaps``, so the inverter-by-timestamp join is
    only needed for the few weather readings outside those slots.
    """
    sunny_times = weather.filter(is_sunny(settings)).select(*PLANT_TIME_KEY)
    reported = generation.select(*READING_KEY, "ac_power")
    imputed_power = F.when(F.col("classification") == POSSIBLE_OUTAGE, 0.0)
    gap_slots = expand_gaps(gaps, settings).select(
        *READING_KEY, imputed_power.alias("ac_power")
    )
    covered_intervals = reported.unionByName(gap_slots).join(
        sunny_times, PLANT_TIME_KEY, "left_semi"
    )

    is_outside_slots = ~(
        settings.grid.is_on_grid("date_time") & period.contains("date_time")
    )
    inverters = generation.select(*INVERTER_KEY).distinct()
    uncovered_intervals = attach(
        inverters, sunny_times.filter(is_outside_slots), PLANT_KEY
    ).join(reported.filter(is_outside_slots), READING_KEY, "left_anti")

    state = (
        F.when(F.col("ac_power") > 0, "up")
        .when(F.col("ac_power") == 0, "down")
        .otherwise("excluded")
    )
    intervals = covered_intervals.unionByName(
        uncovered_intervals, allowMissingColumns=True
    )
    return intervals.select(*READING_KEY, state.alias("state"))
