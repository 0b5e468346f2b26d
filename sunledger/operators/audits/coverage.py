"""Completeness audits that find missing inverter and plant readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import Grid, day_of, seconds_between
from sunledger.functions.joins import attach
from sunledger.functions.series import find_gaps
from sunledger.operators.audits.evidence import Evidence
from sunledger.schemas import INVERTER_KEY, PLANT_KEY, PLANT_TIME_KEY


def count_missing_slots(gaps: DataFrame, grid: Grid) -> DataFrame:
    """Count the total and daylight slots in each plant's gaps."""
    first_slot = F.col("first_slot")
    last_slot = F.col("last_slot")
    return gaps.groupBy(*PLANT_KEY).agg(
        F.sum(last_slot - first_slot + 1).alias("missing_total"),
        F.sum(grid.daylight_slots(first_slot, last_slot)).alias("missing_daylight"),
    )


def _find_plant_gaps(evidence: Evidence) -> DataFrame:
    return find_gaps(
        evidence.plant_times, PLANT_KEY, evidence.settings.grid, evidence.period
    )


def generation_profile(evidence: Evidence) -> DataFrame:
    """Return the row count, time range and inverter count per plant."""
    return evidence.inverters.groupBy(*PLANT_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
        F.count("*").alias("n_inverters"),
    )


def inverter_coverage(evidence: Evidence) -> DataFrame:
    """Return expected slots minus actual rows per inverter. Off-grid rows can make it negative."""
    n_missing = evidence.n_slots - F.col("n_rows")
    return evidence.inverters.select(
        *INVERTER_KEY, "n_rows", n_missing.alias("missing_intervals")
    )


def plant_missing_timestamps(evidence: Evidence) -> DataFrame:
    """Return the slots in which none of a plant's inverters reported."""
    return evidence.settings.grid.expand(_find_plant_gaps(evidence)).select(
        *PLANT_TIME_KEY
    )


def plant_missing_by_day(evidence: Evidence) -> DataFrame:
    """Count plant-wide missing slots per day, omitting complete days."""
    by_day = plant_missing_timestamps(evidence).groupBy(*PLANT_KEY, day_of())
    return by_day.agg(F.count("*").alias("missing_intervals"))


def plant_missing_day_night(evidence: Evidence) -> DataFrame:
    """Split plant-wide missing slots into daylight, when generation is expected, and night."""
    counts = count_missing_slots(_find_plant_gaps(evidence), evidence.settings.grid)
    return counts.withColumn(
        "missing_night", F.col("missing_total") - F.col("missing_daylight")
    )


def inverter_missing_intervals(evidence: Evidence) -> DataFrame:
    """Count the timestamps at which the plant reported but the inverter did not.

    An inverter's timestamps are a subset of its plant's, so subtracting the counts is exact and
    avoids joining every inverter to every timestamp.
    """
    in_daylight = evidence.settings.grid.is_daylight("date_time")
    plant_counts = evidence.plant_times.groupBy(*PLANT_KEY).agg(
        F.count("*").alias("times"), F.count_if(in_daylight).alias("daylight_times")
    )
    return (
        attach(evidence.inverters, plant_counts, PLANT_KEY)
        .select(
            *INVERTER_KEY,
            (F.col("times") - F.col("n_rows")).alias("missing_intervals"),
            (F.col("daylight_times") - F.col("daylight_rows")).alias(
                "missing_daylight"
            ),
        )
        .filter(F.col("missing_intervals") > 0)
    )


def longest_gaps(evidence: Evidence, k: int = 20) -> DataFrame:
    """Return the fleet's ``k`` longest gaps between consecutive readings of an inverter."""
    duration = F.col("date_time") - F.col("previous_date_time")
    return (
        evidence.silences.orderBy(duration.desc(), *INVERTER_KEY, "date_time")
        .limit(k)
        .select(
            *INVERTER_KEY,
            F.col("previous_date_time").alias("last_reading_before_gap"),
            F.col("date_time").alias("first_reading_after_gap"),
            seconds_between("previous_date_time", "date_time").alias("gap_seconds"),
        )
    )
