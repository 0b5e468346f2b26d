"""Inverter performance patterns: long-term trends, hourly profiles and peer comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import day_of
from sunledger.functions.clustering import k_means
from sunledger.functions.joins import attach
from sunledger.functions.quantiles import group_quantiles
from sunledger.operators.cleaning import interval_energy
from sunledger.operators.losses import RUNNING, in_category
from sunledger.schemas import INVERTER_KEY, PLANT_TIME_KEY
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings

# Hours of the day when the sun is high enough for a reliable performance index (PI).
PROFILE_HOURS = range(8, 16)


def fit_performance_trend(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares linear trend to each inverter's ``pi_running`` over its complete days."""
    pi_running = F.col("pi_running")
    day_number = F.unix_date("day")
    slope = F.regr_slope(pi_running, day_number)
    return (
        daily.filter(F.col("complete") & pi_running.isNotNull())
        .groupBy(*INVERTER_KEY)
        .agg(
            F.count("*").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            slope.alias("slope_per_day"),
            (F.avg(pi_running) + slope * (F.min(day_number) - F.avg(day_number))).alias(
                "fitted_first_pi"
            ),
            (F.avg(pi_running) + slope * (F.max(day_number) - F.avg(day_number))).alias(
                "fitted_last_pi"
            ),
        )
        .filter(F.col("n_days") >= min_days)
    )


def build_hourly_profiles(power: DataFrame) -> DataFrame:
    """Build each inverter's hourly PI vector, ``point``, normalized by its mean, ``mean_pi``.

    Normalizing gives inverters with the same shading similar profiles regardless of their overall
    performance. Inverters missing any of the ``PROFILE_HOURS`` are excluded.
    """
    is_running = (
        in_category(RUNNING) & (F.col("ac_power") > 0) & (F.col("expected_kw") > 0)
    )
    profile = F.sort_array(F.collect_list(F.struct("hour", "index")))["index"]
    return (
        power.withColumn("hour", F.hour("date_time"))
        .filter(is_running & F.col("hour").between(PROFILE_HOURS[0], PROFILE_HOURS[-1]))
        .groupBy(*INVERTER_KEY, "hour")
        .agg((F.sum("ac_power") / F.sum("expected_kw")).alias("index"))
        .groupBy(*INVERTER_KEY)
        .agg(F.avg("index").alias("mean_pi"), profile.alias("point"))
        .filter(F.size("point") == len(PROFILE_HOURS))
        .withColumn(
            "point",
            F.transform("point", lambda hourly_pi: hourly_pi / F.col("mean_pi")),
        )
    )


def cluster_shortfall_profiles(power: DataFrame, k: int = 3) -> DataFrame:
    """Cluster the fleet's inverters by hourly profile using k-means.

    Typical clusters are morning shading, evening shading and a flat profile.
    """
    return k_means(checkpoint(build_hourly_profiles(power)), INVERTER_KEY, k).drop(
        "point"
    )


def compute_peer_performance(
    generation: DataFrame, min_peers: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each inverter's daily energy with its plant's median output at the same timestamps.

    This does not use weather data, so it still works during sensor outages.
    """
    producing = generation.filter(F.col("ac_power") > 0)
    peer_medians = group_quantiles(
        producing, PLANT_TIME_KEY, F.col("ac_power"), {"level": 0.5}
    )
    energy = F.sum(interval_energy(settings))
    peer_energy = F.sum(F.col("level") * settings.grid.slot_hours)
    valid_medians = checkpoint(peer_medians.filter(F.col("n_values") >= min_peers))
    return (
        attach(
            generation.filter(F.col("ac_power").isNotNull()),
            valid_medians,
            PLANT_TIME_KEY,
        )
        .groupBy(*INVERTER_KEY, day_of())
        .agg(
            F.count("*").alias("n_compared"),
            energy.alias("energy_kwh"),
            peer_energy.alias("peer_energy_kwh"),
            F.try_divide(energy, peer_energy).alias("peer_ratio"),
        )
    )
