"""Audits of energy counter integrity and counter changes across long reporting gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import day_of, seconds_between
from sunledger.functions.joins import attach
from sunledger.functions.numeric import round_for_display
from sunledger.functions.quantiles import group_median
from sunledger.functions.ranking import top_k_per_group
from sunledger.operators.audits.evidence import Evidence, follows_gap_longer_than
from sunledger.operators.cleaning import interval_energy
from sunledger.schemas import INVERTER_KEY, PLANT_KEY
from sunledger.scratch import checkpoint


def total_counter_integrity(evidence: Evidence) -> DataFrame:
    """Count decreases and zero readings of the lifetime counters per plant."""
    decreases = (
        evidence.irregular_steps.filter("total_fell")
        .groupBy(*PLANT_KEY)
        .agg(
            F.count("*").alias("total_decreases"),
            F.count_distinct("source_key").alias("inverters_affected"),
        )
    )
    count_cols = ["total_decreases", "inverters_affected"]
    return (
        evidence.plants.join(decreases, PLANT_KEY, "left")
        .fillna(0, count_cols)
        .select(
            *PLANT_KEY,
            *count_cols,
            "total_is_zero",
            round_for_display("max_total_kwh", 0),
        )
    )


def daily_counter_drops(evidence: Evidence) -> DataFrame:
    """Count intraday decreases of the daily counters per plant, excluding the midnight reset."""
    in_daylight = evidence.settings.grid.is_daylight("date_time")
    drops = (
        evidence.irregular_steps.filter("daily_fell")
        .groupBy(*PLANT_KEY)
        .agg(
            F.count("*").alias("daily_drops"),
            F.count_if(in_daylight).alias("daily_drops_in_daylight"),
        )
    )
    return evidence.plants.select(*PLANT_KEY).join(drops, PLANT_KEY, "left").fillna(0)


def energy_vs_counter(evidence: Evidence) -> DataFrame:
    """Compare each plant's median inverter-day energy from integrated power and the counter."""
    daily_energy = checkpoint(
        evidence.generation.groupBy(*INVERTER_KEY, day_of())
        .agg(
            F.sum(interval_energy(evidence.settings)).alias("integrated"),
            F.max("daily_yield").alias("counted"),
        )
        .select(*PLANT_KEY, "integrated", "counted")
    )
    integrated_medians = group_median(
        daily_energy, PLANT_KEY, F.col("integrated"), "median_ac_energy_kwh"
    )
    counter_medians = group_median(
        daily_energy, PLANT_KEY, F.col("counted"), "median_daily_yield_kwh"
    )
    return integrated_medians.join(counter_medians, PLANT_KEY).select(
        *PLANT_KEY,
        round_for_display("median_ac_energy_kwh", 0),
        round_for_display("median_daily_yield_kwh", 0),
    )


def counter_across_long_gaps(evidence: Evidence) -> DataFrame:
    """Return each long gap with its bounding timestamps and the lifetime counter's increase."""
    return evidence.silences.filter(
        follows_gap_longer_than(evidence.settings.long_silence)
    ).select(
        *INVERTER_KEY,
        F.col("previous_date_time").alias("gap_start"),
        F.col("date_time").alias("gap_end"),
        seconds_between("previous_date_time", "date_time").alias("gap_seconds"),
        round_for_display("counter_increase_kwh", 0),
    )


def _with_healthy_peer(gaps: DataFrame, inverters: DataFrame) -> DataFrame:
    """Add each gap's peer: the other inverter in the same plant with the most producing rows."""
    top_inverters = top_k_per_group(
        inverters,
        PLANT_KEY,
        [F.desc("producing_rows"), F.asc("source_key")],
        2,
        "place",
    )
    candidates = top_inverters.groupBy(*PLANT_KEY).agg(
        F.min_by("source_key", "place").alias("best"),
        F.max(F.when(F.col("place") == 2, F.col("source_key"))).alias("runner_up"),
    )
    peer = F.when(F.col("source_key") == F.col("best"), F.col("runner_up")).otherwise(
        F.col("best")
    )
    return attach(gaps, candidates, PLANT_KEY).select(
        *gaps.columns, peer.alias("peer_source_key")
    )


def peer_energy(evidence: Evidence) -> DataFrame:
    """Return each long gap with the energy that a healthy peer inverter produced during it.

    Gaps with the same peer and time range are deduplicated and summed once. The join key includes
    the day, so each gap is matched only with peer readings from the days it covers.
    """
    gaps = checkpoint(
        _with_healthy_peer(counter_across_long_gaps(evidence), evidence.inverters)
    )
    gap_key = [*PLANT_KEY, "peer_source_key", "gap_start", "gap_end"]
    days = F.explode(
        F.sequence(F.unix_date(day_of("gap_start")), F.unix_date(day_of("gap_end")))
    )
    gap_days = gaps.select(*gap_key).distinct().withColumn("day", days)
    readings = evidence.generation.withColumns(
        {"peer_source_key": F.col("source_key"), "day": F.unix_date(day_of())}
    )
    peer_totals = (
        readings.join(gap_days, [*PLANT_KEY, "peer_source_key", "day"])
        .filter(
            (F.col("date_time") > F.col("gap_start"))
            & (F.col("date_time") < F.col("gap_end"))
        )
        .groupBy(*gap_key)
        .agg(
            F.count("*").alias("peer_readings"),
            round_for_display(F.sum(interval_energy(evidence.settings)), 0).alias(
                "peer_energy_kwh"
            ),
        )
    )
    return attach(gaps, peer_totals, gap_key, "left").select(
        *INVERTER_KEY,
        "gap_start",
        "gap_end",
        "counter_increase_kwh",
        "peer_source_key",
        F.coalesce("peer_readings", F.lit(0)).alias("peer_readings"),
        "peer_energy_kwh",
    )
