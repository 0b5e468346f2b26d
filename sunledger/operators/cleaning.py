"""Corrections and quality flags for inverter readings. No reading is ever dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import MICROS_PER_DAY, to_micros
from sunledger.functions.joins import attach
from sunledger.functions.numeric import holds
from sunledger.functions.series import has_oversized_series, with_lag_lead
from sunledger.functions.sizing import fits_broadcast, fits_broadcast_uncompressed
from sunledger.schemas import (
    GENERATION,
    INVERTER_KEY,
    PLANT_KEY,
    PLANT_TIME_KEY,
    WEATHER,
)
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings

CLEAN_COLUMNS = [
    *GENERATION.columns,
    *WEATHER.measurements,
    "dc_power_raw",
    "flag_dc_rescaled",
    "energy_kwh",
    "flag_no_weather",
    "flag_power_without_sun",
    "flag_zero_output_in_sun",
    "flag_counter_fault",
    "is_clean",
]


def interval_energy(settings: Settings = DEFAULTS) -> Column:
    """Compute a reading's kWh from AC power, which is more reliable than the yield counters."""
    return F.col("ac_power") * settings.grid.slot_hours


def is_power_without_sun() -> Column:
    return (F.col("irradiation") == 0) & (F.col("ac_power") > 0)


def is_zero_output_in_sun(settings: Settings = DEFAULTS) -> Column:
    return (F.col("irradiation") > settings.good_sun) & (F.col("ac_power") == 0)


def is_counter_fault() -> Column:
    """Check whether the lifetime counter is zero or below ``previous_total_yield``."""
    return (F.col("total_yield") == 0) | (
        F.col("total_yield") < F.col("previous_total_yield")
    )


def join_weather(
    readings: DataFrame,
    weather: DataFrame,
    how: str = "left",
    spread_by: str = "source_key",
) -> DataFrame:
    """Join readings with weather on plant and exact timestamp.

    Over many days, the timestamp in the join key distributes even the largest plant evenly. Over a
    few slots, as in a live batch, the join is skewed, so its keys are salted by ``spread_by``.
    """
    return attach(
        readings,
        _select_weather_columns(weather),
        PLANT_TIME_KEY,
        how,
        spread_by,
        compressible=True,
    )


def _select_weather_columns(weather: DataFrame) -> DataFrame:
    return weather.select(*PLANT_TIME_KEY, *WEATHER.measurements)


def can_broadcast_weather(weather: DataFrame) -> bool:
    return fits_broadcast_uncompressed(_select_weather_columns(weather))


def join_weather_subset(
    readings: DataFrame, weather: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Inner-join readings with a weather subset, such as its sunny rows, as in ``join_weather``.

    If the subset is too large to broadcast, readings are prefiltered to its time-of-day range per
    plant and shuffled by day instead of by timestamp. Each inverter-day then stays in one
    partition, so aggregating over it needs no second shuffle of the readings.
    """
    if can_broadcast_weather(weather):
        return join_weather(readings, weather, "inner")

    micros = to_micros("date_time")
    timestamp = F.col("date_time")
    time_of_day = F.pmod(micros, MICROS_PER_DAY)
    bound_exprs = [
        F.min(time_of_day).alias("_earliest"),
        F.max(time_of_day).alias("_latest"),
    ]
    time_bounds = checkpoint(weather.groupBy(*PLANT_KEY).agg(*bound_exprs))
    if fits_broadcast(time_bounds):
        is_in_range = time_of_day.between(F.col("_earliest"), F.col("_latest"))
        readings = (
            attach(readings, time_bounds, PLANT_KEY)
            .filter(is_in_range)
            .select(*readings.columns)
        )

    # Only timestamps whole slots apart share a key, which caps the fan-out at one day's slots.
    day_key = (micros - time_of_day + F.pmod(micros, settings.grid.slot_micros)).alias(
        "_day"
    )
    keyed_weather = weather.select(
        *PLANT_KEY, day_key, timestamp.alias("_time"), *WEATHER.measurements
    )
    joined = attach(
        readings.select("*", day_key),
        keyed_weather,
        [*PLANT_KEY, "_day"],
        compressible=True,
    )
    # Use between(): Spark would push an equality into the join key and shuffle by timestamp.
    return joined.filter(timestamp.between(F.col("_time"), F.col("_time"))).drop(
        "_day", "_time"
    )


def rescale_dc(
    df: DataFrame, scale_factors: DataFrame, column: str = "dc_power"
) -> DataFrame:
    """Divide DC power by the plant's scale factor, if any, and keep the raw value as a column.

    ``column`` may also be anything that scales with DC power, such as its sum or median.
    """
    return _divide_by_factor(attach(df, scale_factors, PLANT_KEY, "left"), column)


def _divide_by_factor(df: DataFrame, column: str) -> DataFrame:
    factor = F.col("scale_factor")
    corrected_columns = {
        f"{column}_raw": F.col(column),
        column: F.col(column) / F.coalesce(factor, F.lit(1.0)),
        "flag_dc_rescaled": factor.isNotNull(),
    }
    return df.withColumns(corrected_columns).drop("scale_factor")


def flag_counter_faults(readings: DataFrame, may_flood: bool = True) -> DataFrame:
    """Add ``flag_counter_fault``, comparing each reading with the inverter's previous one."""
    return (
        with_lag_lead(readings, INVERTER_KEY, ["total_yield"], may_flood=may_flood)
        .withColumn("flag_counter_fault", holds(is_counter_fault()))
        .drop("previous_total_yield")
    )


def flag_quality(readings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag readings with missing or contradictory weather, and mark the rest ``is_clean``."""
    no_weather = F.col("irradiation").isNull()
    power_without_sun = holds(is_power_without_sun())
    zero_output_in_sun = holds(is_zero_output_in_sun(settings))
    return readings.withColumns(
        {
            "flag_no_weather": no_weather,
            "flag_power_without_sun": power_without_sun,
            "flag_zero_output_in_sun": zero_output_in_sun,
            "is_clean": ~(no_weather | power_without_sun | zero_output_in_sun),
        }
    )


def generation_clean(
    generation: DataFrame,
    weather: DataFrame,
    scale_factors: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enrich every reading with weather, corrected DC power, interval energy and quality flags.

    The counter check runs after the weather join, leaving rows partitioned by inverter and sorted
    by time. That layout compresses well, and later per-inverter aggregations need little shuffling.
    Scale factors too large to broadcast are expanded per inverter to reuse that check's shuffle.
    """
    is_skewed = has_oversized_series(generation, INVERTER_KEY)
    flagged = flag_counter_faults(join_weather(generation, weather), is_skewed)
    if fits_broadcast(scale_factors):
        corrected = rescale_dc(flagged, scale_factors)
    else:
        inverter_factors = attach(
            checkpoint(generation.select(*INVERTER_KEY).distinct()),
            scale_factors,
            PLANT_KEY,
        )
        corrected = _divide_by_factor(
            flagged.join(inverter_factors, INVERTER_KEY, "left"), "dc_power"
        )
    return (
        corrected.transform(flag_quality, settings)
        .withColumn("energy_kwh", interval_energy(settings))
        .select(*CLEAN_COLUMNS)
    )


def flag_summary(readings: DataFrame) -> DataFrame:
    """Count total rows, rows with each flag and clean rows per plant."""
    flag_columns = [name for name in CLEAN_COLUMNS if name.startswith("flag_")]
    return readings.groupBy(*PLANT_KEY).agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(flag).alias(flag.removeprefix("flag_")) for flag in flag_columns],
        F.count_if("is_clean").alias("clean_rows"),
    )
