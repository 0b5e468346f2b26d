"""Summaries of the raw tables, shared across audits."""

from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.concurrency import locked_cached_property, run_concurrently
from sunledger.functions.clock import Period, day_of, gap_exceeds
from sunledger.functions.series import Extent, with_lag_lead
from sunledger.operators.cleaning import is_zero_output_in_sun, join_weather
from sunledger.schemas import INVERTER_KEY, PLANT_KEY, PLANT_TIME_KEY, READING_KEY
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings

SUMMARY_TABLES = [
    "plants",
    "inverters",
    "plant_times",
    "irregular_steps",
    "standstills",
]


def acdc_ratio() -> Column:
    """Return the raw AC/DC power ratio, or null unless DC power is positive."""
    return F.when(F.col("dc_power") > 0, F.col("ac_power") / F.col("dc_power"))


def follows_gap_longer_than(duration: timedelta) -> Column:
    return gap_exceeds("previous_date_time", "date_time", duration)


@dataclass
class Evidence:
    """The raw tables and the derived summaries used by the audits.

    The summaries are lazy, so a single audit computes only the columns that it uses. Audits that
    run together should share a ``checkpointed`` copy, which serves all of them with five scans.
    """

    generation: DataFrame
    weather: DataFrame
    scale_factors: DataFrame
    settings: Settings = DEFAULTS

    def checkpointed(self) -> "Evidence":
        """Return a copy with all summaries computed concurrently and checkpointed."""
        copy = replace(self)

        def checkpoint_summary(name: str) -> None:
            setattr(copy, name, checkpoint(getattr(copy, name)))

        jobs = [partial(checkpoint_summary, name) for name in SUMMARY_TABLES]
        run_concurrently(self.generation.sparkSession, *jobs)
        return copy

    @locked_cached_property
    def extent(self) -> Extent:
        return Extent.of(self.generation, INVERTER_KEY)

    @property
    def period(self) -> Period:
        """The expected reporting period: as configured, or else the generation date range."""
        return self.settings.period(self.extent.period)

    @property
    def n_slots(self) -> int:
        return len(self.settings.grid.slots_in(self.period))

    @cached_property
    def plants(self) -> DataFrame:
        """Reading counts, time range and maximum values per plant."""
        has_dc_power = F.col("dc_power") > 0
        return self.generation.groupBy(*PLANT_KEY).agg(
            F.min("date_time").alias("first_reading"),
            F.max("date_time").alias("last_reading"),
            F.count_if(F.col("dc_power") < 0).alias("neg_dc"),
            F.count_if(F.col("ac_power") < 0).alias("neg_ac"),
            F.count_if(F.col("daily_yield") < 0).alias("neg_daily"),
            F.count_if(F.col("total_yield") < 0).alias("neg_total"),
            F.count_if(F.col("total_yield") == 0).alias("total_is_zero"),
            F.max("total_yield").alias("max_total_kwh"),
            F.count_if(has_dc_power).alias("converting_rows"),
            F.max(F.when(has_dc_power, F.col("dc_power"))).alias("max_dc"),
            F.max(F.when(has_dc_power, F.col("ac_power"))).alias("max_ac"),
        )

    @cached_property
    def inverters(self) -> DataFrame:
        """Reading counts, time range and mean AC/DC ratio per inverter."""
        return self.generation.groupBy(*INVERTER_KEY).agg(
            F.count("*").alias("n_rows"),
            F.min("date_time").alias("first_reading"),
            F.max("date_time").alias("last_reading"),
            F.count_if(self.settings.grid.is_daylight("date_time")).alias(
                "daylight_rows"
            ),
            F.count_if(F.col("ac_power") > 0).alias("producing_rows"),
            F.count_if(F.col("dc_power") > 0).alias("converting_rows"),
            F.avg(acdc_ratio()).alias("mean_ratio"),
        )

    @cached_property
    def plant_times(self) -> DataFrame:
        """One row per plant and reported timestamp, matching the grain of the weather table."""
        return self.generation.groupBy(*PLANT_TIME_KEY).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("ac_power") > 0).alias("producing_rows"),
            F.max("ac_power").alias("max_ac"),
        )

    @cached_property
    def irregular_steps(self) -> DataFrame:
        """Readings that follow a reporting gap or show a counter decrease."""
        lag_cols = ["date_time", "daily_yield", "total_yield"]
        lagged = with_lag_lead(
            self.generation, INVERTER_KEY, lag_cols, (), self.extent.may_flood
        )
        same_day = day_of("previous_date_time") == day_of("date_time")
        return lagged.select(
            *READING_KEY,
            "previous_date_time",
            (F.col("total_yield") - F.col("previous_total_yield")).alias(
                "counter_increase_kwh"
            ),
            (F.col("total_yield") < F.col("previous_total_yield")).alias("total_fell"),
            ((F.col("daily_yield") < F.col("previous_daily_yield")) & same_day).alias(
                "daily_fell"
            ),
        ).filter(
            F.col("total_fell")
            | F.col("daily_fell")
            | follows_gap_longer_than(self.settings.silence)
        )

    @property
    def silences(self) -> DataFrame:
        return self.irregular_steps.filter(
            follows_gap_longer_than(self.settings.silence)
        )

    @cached_property
    def standstills(self) -> DataFrame:
        """Count of zero-output intervals in sunlight, for each inverter that has any."""
        return (
            join_weather(self.generation, self.weather, "inner")
            .filter(is_zero_output_in_sun(self.settings))
            .groupBy(*INVERTER_KEY)
            .agg(F.count("*").alias("zero_output_intervals"))
        )
