"""Datasets for the standard charts, ready for any plotting or dashboard tool."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import Period, day_of
from sunledger.functions.numeric import clamp, round_for_sorting, holds
from sunledger.functions.ranking import with_position
from sunledger.schemas import INVERTER_KEY, INVERTER_DAY_KEY, PLANT_KEY, READING_KEY
from sunledger.scratch import checkpoint


def model_fit_points(healthy_readings: DataFrame, kpi_inverter: DataFrame) -> DataFrame:
    """Return actual and expected power for every healthy reading of each plant's best inverter."""
    top_ranked = kpi_inverter.filter(F.col("pr_rank") == 1)
    best_inverters = top_ranked.groupBy(*PLANT_KEY).agg(
        F.min("source_key").alias("source_key")
    )
    return healthy_readings.join(best_inverters, INVERTER_KEY, "left_semi").select(
        *READING_KEY, "expected_kw", "ac_power"
    )


def get_worst_day_profile(power: DataFrame, daily_metrics: DataFrame) -> DataFrame:
    """Return expected and actual power for the complete inverter-day with most downtime loss."""
    worst_day = (
        daily_metrics.filter("complete")
        .orderBy(round_for_sorting("downtime_loss_kwh", 6).desc(), *INVERTER_DAY_KEY)
        .select(*INVERTER_DAY_KEY)
        .limit(1)
    )
    is_below_expected = holds(F.col("expected_kw") > F.col("ac_power"))
    return (
        power.select("*", day_of())
        .join(F.broadcast(worst_day), INVERTER_DAY_KEY, "left_semi")
        .select(
            *READING_KEY,
            "expected_kw",
            "ac_power",
            is_below_expected.alias("below_expected")
        )
    )


def build_shortfall_heatmap(daily_metrics: DataFrame) -> DataFrame:
    """Return the shortfall (0 to 1) per complete inverter-day; position 1 is a plant's worst."""
    shortfall = clamp(1 - F.col("pi_total"), 0.0, 1.0).alias("shortfall")
    inverters = checkpoint(
        daily_metrics.filter(F.col("complete") & F.col("pi_total").isNotNull())
        .groupBy(*INVERTER_KEY)
        .agg(
            F.avg("pi_total").alias("mean_pi"),
            F.collect_list(F.struct("day", shortfall)).alias("cells"),
        )
    )
    sort_order = [round_for_sorting("mean_pi").asc(), F.asc("source_key")]
    ranked = with_position(inverters, PLANT_KEY, sort_order, "inverter_position")
    return ranked.select(*INVERTER_KEY, F.inline("cells"), "inverter_position")


def pivot_heatmap(heatmap: DataFrame, period: Period) -> DataFrame:
    """Pivot ``build_shortfall_heatmap`` output to one row per inverter and one column per day."""
    return (
        heatmap.withColumn("day", F.col("day").cast("string"))
        .groupBy(*PLANT_KEY, "inverter_position", "source_key")
        .pivot("day", [str(day) for day in period.days])
        .max("shortfall")
    )
