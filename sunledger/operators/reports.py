"""Report tables, rounded, ranked and filtered for presentation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import day_of
from sunledger.functions.joins import attach
from sunledger.functions.numeric import round_for_sorting, percent, round_for_display
from sunledger.functions.ranking import top_k_per_group, with_rank
from sunledger.functions.series import with_run_id
from sunledger.operators.cleaning import interval_energy
from sunledger.operators.kpis import maintenance_sort_order
from sunledger.schemas import INVERTER_KEY, PLANT_KEY, PLANT_DAY_KEY
from sunledger.settings import DEFAULTS, Settings


def _aggregate_plant_energy(generation: DataFrame, settings: Settings) -> DataFrame:
    return generation.groupBy(*PLANT_KEY, day_of()).agg(
        F.sum(interval_energy(settings)).alias("energy_kwh"),
        F.count("*").alias("n_readings"),
    )


def _aggregate_plant_insolation(weather: DataFrame, settings: Settings) -> DataFrame:
    return weather.groupBy(*PLANT_KEY, day_of()).agg(
        F.sum(F.col("irradiation") * settings.grid.slot_hours).alias(
            "insolation_kwh_m2"
        ),
        F.count("*").alias("n_weather"),
    )


def report_plant_daily_energy(
    generation: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return energy per plant and day; null rather than zero if no power was measured."""
    daily_energy = _aggregate_plant_energy(generation, settings)
    return daily_energy.select(
        *PLANT_DAY_KEY, round_for_display("energy_kwh", 0), "n_readings"
    )


def report_plant_daily_insolation(
    weather: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return insolation per plant and day; null rather than zero if none was measured."""
    return _aggregate_plant_insolation(weather, settings).select(
        *PLANT_DAY_KEY, round_for_display("insolation_kwh_m2", 2)
    )


def plant_daily_pr(
    generation: DataFrame,
    weather: DataFrame,
    kpi_plant: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each plant's daily performance ratio (PR). Incomplete days are kept and flagged."""
    inverter_counts = generation.groupBy(*PLANT_KEY).agg(
        F.count_distinct("source_key").alias("n_labels")
    )
    slots_per_day = settings.grid.slots_per_day
    min_completeness = settings.day_completeness
    is_complete = (
        F.col("n_readings") >= min_completeness * (slots_per_day * F.col("n_labels"))
    ) & (F.col("n_weather") >= min_completeness * slots_per_day)
    theoretical_kwh = F.col("capacity_mwp") * 1000 * F.col("insolation_kwh_m2")
    return (
        _aggregate_plant_energy(generation, settings)
        .join(_aggregate_plant_insolation(weather, settings), PLANT_DAY_KEY)
        .join(
            kpi_plant.select(*PLANT_KEY, "capacity_mwp").join(
                inverter_counts, PLANT_KEY
            ),
            PLANT_KEY,
        )
        .select(
            *PLANT_DAY_KEY,
            round_for_display("energy_kwh", 0),
            round_for_display("insolation_kwh_m2", 2),
            round_for_display(F.try_divide("energy_kwh", theoretical_kwh), 3).alias(
                "pr"
            ),
            is_complete.alias("complete_day"),
        )
    )


def report_plant_comparison(kpi_plant: DataFrame) -> DataFrame:
    """Return the main KPIs of each plant for comparison."""
    return kpi_plant.select(
        *PLANT_KEY,
        round_for_display("capacity_mwp", 1),
        round_for_display(F.col("energy_total_mwh"), 0).alias("energy_mwh"),
        percent("pr").alias("pr_pct"),
        percent("availability").alias("availability_pct"),
        round_for_display("downtime_hours", 0),
    )


def inverter_ranking(kpi_inverter: DataFrame) -> DataFrame:
    """Return inverter PR and availability ranks within each plant, based on unrounded values."""
    return kpi_inverter.select(
        *INVERTER_KEY,
        percent("pr").alias("pr_pct"),
        "pr_rank",
        percent("availability").alias("availability_pct"),
        "availability_rank",
    )


def bottom_inverters(kpis: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the inverters with the lowest PR in each plant, ranked worst first."""
    inverters_with_pr = kpis.filter(F.col("pr").isNotNull())
    k = settings.bottom_inverters
    return top_k_per_group(
        inverters_with_pr, PLANT_KEY, maintenance_sort_order(), k, "worst_position"
    ).select(
        *PLANT_KEY,
        "worst_position",
        "source_key",
        percent("pr").alias("pr_pct"),
        percent("availability").alias("availability_pct"),
        round_for_display("downtime_hours", 1),
    )


def pr_vs_plant_average(kpis: DataFrame) -> DataFrame:
    """Return the difference between each inverter's PR and its plant's unweighted mean."""
    plant_averages = kpis.groupBy(*PLANT_KEY).agg(F.avg("pr").alias("plant_pr"))
    return attach(kpis, plant_averages, PLANT_KEY).select(
        *INVERTER_KEY,
        percent("pr").alias("pr_pct"),
        percent("plant_pr").alias("plant_avg_pr_pct"),
        percent(F.col("pr") - F.col("plant_pr")).alias("diff_pct_points"),
    )


def model_accuracy(validation: DataFrame) -> DataFrame:
    """Return accuracy metrics for both models on held-out days."""
    return validation.select(
        *PLANT_KEY,
        "model",
        "n_test",
        round_for_display("mae_kw", 1),
        percent("nmae").alias("nmae_pct"),
        round_for_display("bias_kw", 1),
        round_for_display("r2", 3),
        round_for_display(F.col("gamma_estimate"), 4).alias("gamma_per_degc"),
        "n_test_days",
        "test_days",
    )


def report_category_share(expected_power: DataFrame) -> DataFrame:
    """Return the share of each plant's sunny intervals spent running, clipping or down."""
    counts = expected_power.groupBy(*PLANT_KEY, "category").agg(
        F.count("*").alias("intervals")
    )
    share = F.col("intervals") / F.sum("intervals").over(Window.partitionBy(*PLANT_KEY))
    return counts.withColumn("share_pct", percent(share, 2))


def report_plant_losses(losses: DataFrame) -> DataFrame:
    """Aggregate ``expected_inverter`` to expected, actual and lost energy by cause per plant."""
    expected_mwh = F.sum("expected_mwh")
    loss_mwh = F.sum("total_loss_mwh")
    return losses.groupBy(*PLANT_KEY).agg(
        round_for_display(expected_mwh, 0).alias("expected_mwh"),
        round_for_display(F.sum("actual_mwh"), 0).alias("actual_mwh"),
        round_for_display(F.sum("downtime_loss_mwh"), 1).alias("downtime_mwh"),
        round_for_display(F.sum("underperformance_mwh"), 1).alias(
            "underperformance_mwh"
        ),
        round_for_display(F.sum("clipping_loss_mwh"), 1).alias("clipping_mwh"),
        round_for_display(loss_mwh, 1).alias("total_loss_mwh"),
        percent(F.try_divide(loss_mwh, expected_mwh)).alias("loss_pct_of_expected"),
    )


def report_inverter_loss_ranking(losses: DataFrame) -> DataFrame:
    """Rank each plant's inverters by energy loss and include the main causes."""
    return with_rank(
        losses, PLANT_KEY, round_for_sorting("total_loss_mwh"), "loss_rank"
    ).select(
        *PLANT_KEY,
        "loss_rank",
        "source_key",
        round_for_display("total_loss_mwh", 1),
        round_for_display(F.col("downtime_loss_mwh"), 1).alias("downtime_mwh"),
        round_for_display("underperformance_mwh", 1),
        round_for_display("median_pi_running", 3),
        "sustained_days",
    )


def report_top_loss_inverters(losses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` inverters by energy loss across the fleet."""
    metric_columns = [
        "expected_mwh",
        "actual_mwh",
        "downtime_loss_mwh",
        "clipping_loss_mwh",
        "underperformance_mwh",
        "total_loss_mwh",
        "median_pi_running",
    ]
    sort_columns = ["negated_loss", *INVERTER_KEY]
    top_inverters = (
        losses.withColumn("negated_loss", -round_for_sorting("total_loss_mwh"))
        .orderBy(*sort_columns)
        .limit(k)
    )
    rounded_metrics = [round_for_display(name, 2) for name in metric_columns]
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*sort_columns, *metric_columns, "sustained_days"))
    )
    return (
        top_inverters.agg(sorted_rows.alias("top"))
        .select(F.posexplode("top").alias("index", "inverter"))
        .select((F.col("index") + 1).cast("long").alias("loss_position"), "inverter.*")
        .select("loss_position", *INVERTER_KEY, *rounded_metrics, "sustained_days")
    )


def report_plant_daily_pi(expected_daily: DataFrame) -> DataFrame:
    """Return daily performance index and downtime loss per plant, over complete inverter-days."""
    performance_index = F.try_divide(F.sum("actual_kwh"), F.sum("expected_kwh"))
    return (
        expected_daily.filter("complete")
        .groupBy(*PLANT_DAY_KEY)
        .agg(
            round_for_display(performance_index, 3).alias("performance_index"),
            round_for_display(F.sum("downtime_loss_kwh"), 0).alias("downtime_kwh"),
            F.count("*").alias("inverters"),
        )
    )


def report_sustained_periods(expected_daily: DataFrame) -> DataFrame:
    """Return one row per inverter and run of consecutive days with sustained underperformance."""
    return (
        with_run_id(
            expected_daily.filter("sustained_underperformance"),
            INVERTER_KEY,
            F.unix_date("day"),
            1,
        )
        .groupBy(*INVERTER_KEY, "run")
        .agg(
            F.min("day").alias("period_start"),
            F.max("day").alias("period_end"),
            F.count("*").alias("low_pi_days"),
        )
        .drop("run")
    )


def report_sustained_inverters(losses: DataFrame) -> DataFrame:
    """Return inverters with sustained underperformance and their median PI over all days."""
    underperforming = losses.filter(F.col("sustained_days") > 0)
    return underperforming.select(
        *INVERTER_KEY, "sustained_days", round_for_display("median_pi_running", 3)
    )
