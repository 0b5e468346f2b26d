"""Running totals: each micro-batch is aggregated and then merged into the stored totals."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import Period, day_of, hour_start
from sunledger.operators.cleaning import join_weather_subset, interval_energy
from sunledger.operators.kpis import completeness, energy_aggregates
from sunledger.operators.losses import (
    MODEL_CONSTANTS,
    can_be_modelled,
    with_expected_kw,
)
from sunledger.schemas import (
    INVERTER_KEY,
    INVERTER_DAY_KEY,
    PLANT_KEY,
    READING_KEY,
    UPSERT_KEYS,
)
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.tables import Warehouse
from sunledger.streaming.runner import start_stream

DAILY_ENERGY = "live_daily_energy"
HOURLY_PERFORMANCE = "hourly_performance"


def _update_running_totals(
    batch_totals: DataFrame,
    merge_func: Callable[[DataFrame, DataFrame], DataFrame],
    warehouse: Warehouse,
    table_name: str,
    batch_label: str,
) -> None:
    """Append updated totals for the batch's keys. The last key column must be the time column."""
    key_columns = UPSERT_KEYS[table_name]
    table = warehouse.table(table_name, key_columns[-1])
    if not table.exists():
        table.append(merge_func(batch_totals.limit(0), batch_totals), batch_label)
    elif not table.has_applied(batch_label):
        batch_totals = checkpoint(batch_totals)
        table.append(
            merge_func(
                warehouse.look_up(table_name, batch_totals, key_columns), batch_totals
            ),
            batch_label,
        )


def start_daily_energy_stream(
    readings: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily energy and completeness per inverter in the ``live_daily_energy`` table."""

    def merge_daily_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
        return (
            stored.select(*new.columns)
            .unionByName(new)
            .groupBy(*INVERTER_DAY_KEY)
            .agg(
                F.sum("energy_kwh").alias("energy_kwh"),
                F.sum("n_readings").alias("n_readings"),
                completeness(F.sum("n_readings"), settings).alias("completeness"),
                F.max("last_reading").alias("last_reading"),
            )
        )

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_totals = batch_df.groupBy(*INVERTER_KEY, day_of()).agg(
            *energy_aggregates(settings), F.max("date_time").alias("last_reading")
        )
        _update_running_totals(
            batch_totals, merge_daily_totals, warehouse, DAILY_ENERGY, batch_label
        )

    power_df = readings.select(*READING_KEY, "ac_power")
    return start_stream(DAILY_ENERGY, power_df, warehouse, apply_batch, every)


def _aggregate_hourly_totals(modelled_df: DataFrame, settings: Settings) -> DataFrame:
    return (
        modelled_df.dropna(subset=["ac_power", "expected_kw"])
        .groupBy(*PLANT_KEY, hour_start("date_time").alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.col("ac_power") == 0).alias("zero_readings"),
            F.sum(interval_energy(settings)).alias("actual_kwh"),
            F.sum(F.col("expected_kw") * settings.grid.slot_hours).alias(
                "expected_kwh"
            ),
        )
    )


def _merge_hourly_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    key_columns = [*PLANT_KEY, "hour_start"]
    return (
        stored.select(*new.columns)
        .unionByName(new)
        .groupBy(*key_columns)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in new.columns
                if name not in key_columns
            ]
        )
        .withColumn("performance_index", F.try_divide("actual_kwh", "expected_kwh"))
    )


def start_hourly_performance_stream(
    readings: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Score readings against the physics model and write the totals to ``hourly_performance``.

    The model constants are re-read from the ``kpi_plant`` table for every batch, while
    ``weather`` is a static table. Missing readings are not imputed.
    """

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_weather = weather.filter(Period.of(batch_df).contains("date_time"))
        constants = warehouse.read("kpi_plant").select(*PLANT_KEY, *MODEL_CONSTANTS)
        sunny_df = join_weather_subset(
            batch_df, batch_weather.filter(can_be_modelled(settings)), settings
        )
        modelled_df = with_expected_kw(sunny_df, constants, settings)
        batch_totals = _aggregate_hourly_totals(modelled_df, settings)
        _update_running_totals(
            batch_totals,
            _merge_hourly_totals,
            warehouse,
            HOURLY_PERFORMANCE,
            batch_label,
        )

    power_df = readings.select(*READING_KEY, "ac_power")
    return start_stream(HOURLY_PERFORMANCE, power_df, warehouse, apply_batch, every)
