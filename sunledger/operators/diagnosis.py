"""Root cause analysis of inverter energy losses, based on each cause's output pattern.

=================  ===============================================================================
dead_inverter      no output at all, or none in the final days while the plant kept producing
silence            no readings in sunny intervals, and no counter evidence of production
grid_outage        no output at the same time as nearly all other active inverters in the plant
trips              no output while the other inverters kept running, or where there are no others
clipping           output capped at the plant's limit
shade              recurring underperformance in the same part of the day
sensor_fault       stuck, out-of-range or false zero sensor values, or plant-wide daily shifts
soiling            the daily performance level declines slightly on most days
failed_strings     a step drop in the daily level on some days, not seen in peer inverters
weak_array         even the best days are below the plant's baseline
=================  ===============================================================================

The shortfall is attributed to these causes in kWh, and the largest is reported as the likely cause.
Shade is removed before evaluating the daily level, and plant-wide shifts before inverter-specific
ones, so losses are not double-counted for an inverter with two faults. For reporting gaps and false
zero irradiation, the kWh are the energy that could not be verified. An inverter with no loss but a
long reporting gap, during which its counter increased, is classified as ``lost_link``.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sunledger.concurrency import run_concurrently
from sunledger.functions.clock import day_of, gap_exceeds
from sunledger.functions.joins import attach
from sunledger.functions.numeric import holds, total
from sunledger.functions.series import with_lag_lead
from sunledger.operators.availability import is_sunny
from sunledger.operators.cleaning import interval_energy, join_weather
from sunledger.operators.gaps import DATA_LOSS, UNKNOWN, expand_gaps
from sunledger.operators.losses import (
    CLIPPING,
    DOWNTIME,
    RUNNING,
    in_category,
    with_expected_kw,
)
from sunledger.schemas import (
    INVERTER_KEY,
    INVERTER_DAY_KEY,
    PLANT_KEY,
    PLANT_DAY_KEY,
    PLANT_TIME_KEY,
)
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings

NO_FINDING = "no_significant_loss"
NOT_ASSESSABLE = "not_assessable"
SILENCE = "silence"
LOST_LINK = "lost_link"

# Replaces the category of a producing interval whose expected power is unreliable.
MISMEASURED = "mismeasured"

# Quantile of daily levels used as an inverter's best level, for robustness to a single outlier day.
BEST_DAYS_QUANTILE = 0.9


@dataclass(frozen=True)
class DiagnosisThresholds:
    """Detection thresholds for each fault pattern. Levels are fractions of expected output."""

    # Hours of the day at which morning ends and evening begins.
    midday_hours: tuple[int, int] = (10, 14)
    # An event is plant-wide if it affects this fraction of the inverters, and at least two.
    plant_share: float = 0.8
    possible_module_temperatures: tuple[float, float] = (-50.0, 100.0)
    dead_after: timedelta = timedelta(days=2)
    # A sensor is faulty if it reads 0 while an inverter produces for this many hours in a day.
    dark_hours: float = 2.0
    shade_depth: float = 0.05
    common_shift: float = 0.07
    daily_noise: float = 0.02
    soiling_per_day: float = 0.002
    soiling_falling_days: float = 0.6
    string_step: float = 0.1
    weak_level: float = 0.95
    # Minimum loss for a cause to be reported, as a fraction of the inverter's expected energy.
    significant_loss: float = 0.01


def _find_sensor_fault_times(
    weather: DataFrame, thresholds: DiagnosisThresholds, settings: Settings
) -> DataFrame:
    """Return the sunny timestamps with a stuck sensor or an out-of-range module temperature."""
    irradiation = F.col("irradiation")
    is_stuck = (irradiation == F.col("previous_irradiation")) & (
        irradiation == F.col("next_irradiation")
    )
    is_valid_temperature = F.col("module_temperature").between(
        *thresholds.possible_module_temperatures
    )
    return (
        with_lag_lead(weather, PLANT_KEY, ["irradiation"], ["irradiation"])
        .filter(is_sunny(settings) & (is_stuck | ~is_valid_temperature))
        .select(*PLANT_TIME_KEY, F.lit(True).alias("sensor_is_bad"))
    )


def _aggregate_day_parts(
    power: DataFrame,
    sensor_faults: DataFrame,
    thresholds: DiagnosisThresholds,
    settings: Settings,
) -> DataFrame:
    """Aggregate intervals by part of day in one pass. Only downtime keeps its exact timestamps."""
    hour, (midday_start, evening_start) = F.hour("date_time"), thresholds.midday_hours
    day_part = (
        F.when(hour < midday_start, "morning")
        .when(hour < evening_start, "midday")
        .otherwise("evening")
    )
    is_down = in_category(DOWNTIME)
    category = F.when(F.col("sensor_is_bad") & ~is_down, MISMEASURED).otherwise(
        F.col("category")
    )
    downtime_timestamp = F.when(is_down, F.col("date_time")).alias("date_time")
    return (
        attach(
            power.dropna(subset=["ac_power", "expected_kw"]),
            sensor_faults,
            PLANT_TIME_KEY,
            "left",
        )
        .groupBy(
            *INVERTER_KEY,
            day_of(),
            day_part.alias("part"),
            category.alias("category"),
            downtime_timestamp,
        )
        .agg(
            (F.sum("ac_power") * settings.grid.slot_hours).alias("actual"),
            (F.sum("expected_kw") * settings.grid.slot_hours).alias("expected"),
            F.max("date_time").alias("last_seen"),
            F.max(F.when(F.col("ac_power") > 0, F.col("date_time"))).alias(
                "last_output"
            ),
        )
    )


def _affects_plant(
    n_affected: Column, n_inverters: Column, thresholds: DiagnosisThresholds
) -> Column:
    return (n_affected >= 2) & (n_affected >= thresholds.plant_share * n_inverters)


def _aggregate_inverter_energy(day_parts: DataFrame) -> DataFrame:
    """Aggregate expected energy, last output time, and clipping and sensor losses per inverter."""
    shortfall = F.col("expected") - F.col("actual")
    return day_parts.groupBy(*INVERTER_KEY).agg(
        F.sum("expected").alias("expected_kwh"),
        F.max("last_seen").alias("last_seen"),
        F.max("last_output").alias("last_output"),
        total(F.when(in_category(CLIPPING), shortfall)).alias("clipping_kwh"),
        total(F.when(in_category(MISMEASURED) & (shortfall > 0), shortfall)).alias(
            "misread_kwh"
        ),
        F.count_distinct(F.when(in_category(MISMEASURED), F.col("day"))).alias(
            "misread_days"
        ),
    )


def _find_permanent_failures(
    inverter_energy: DataFrame, thresholds: DiagnosisThresholds
) -> DataFrame:
    """Return inverters that never produced or stopped permanently, excluding plant-wide stops."""
    inverters_with_output = inverter_energy.filter(F.col("last_output").isNotNull())
    stop_counts = inverters_with_output.groupBy(*PLANT_KEY, "last_output").count()
    n_active = F.sum("count").over(
        Window.partitionBy(*PLANT_KEY).orderBy(F.desc("last_output"))
    )
    stop_counts = stop_counts.withColumn(
        "with_plant", _affects_plant(F.col("count"), n_active, thresholds)
    )
    is_inactive = gap_exceeds("last_output", "last_seen", thresholds.dead_after)
    return (
        attach(inverter_energy, stop_counts, [*PLANT_KEY, "last_output"], "left")
        .filter(F.col("last_output").isNull() | (is_inactive & ~F.col("with_plant")))
        .select(
            *INVERTER_KEY,
            F.col("last_output").alias("died_at"),
            F.lit(True).alias("dies"),
        )
    )


def _classify_downtime(
    day_parts: DataFrame,
    failures: DataFrame,
    thresholds: DiagnosisThresholds,
    settings: Settings,
) -> DataFrame:
    """Split each inverter's downtime into permanent failure, grid outages and isolated trips."""
    is_after_failure = holds(F.col("dies")) & ~holds(
        F.col("last_seen") <= F.col("died_at")
    )
    day_parts = day_parts.join(failures, INVERTER_KEY, "left").withColumn(
        "dead", is_after_failure
    )
    is_failed = F.col("dead")
    active_parts = day_parts.filter("NOT dead")
    active_counts = active_parts.groupBy(*PLANT_DAY_KEY).agg(
        F.count_distinct("source_key").alias("n_inverters")
    )
    is_plant_down = _affects_plant(F.col("count"), F.col("n_inverters"), thresholds)
    outage_times = checkpoint(
        active_parts.filter(in_category(DOWNTIME))
        .groupBy(*PLANT_DAY_KEY, "date_time")
        .count()
        .join(active_counts, PLANT_DAY_KEY)
        .select(*PLANT_TIME_KEY, is_plant_down.alias("together"))
    )
    is_grid_outage = ~is_failed & holds(F.col("together"))
    is_trip = ~is_failed & ~is_grid_outage
    slot_hours = settings.grid.slot_hours
    return (
        attach(
            day_parts.filter(in_category(DOWNTIME)),
            outage_times,
            PLANT_TIME_KEY,
            "left",
        )
        .groupBy(*INVERTER_KEY)
        .agg(
            total(F.when(is_failed, F.col("expected"))).alias("dead_inverter_kwh"),
            total(F.when(is_grid_outage, F.col("expected"))).alias("grid_outage_kwh"),
            total(F.when(is_trip, F.col("expected"))).alias("trips_kwh"),
            (F.count_if(is_failed) * slot_hours).alias("hours_dead"),
            (F.count_if(is_grid_outage) * slot_hours).alias("hours_together"),
            (F.count_if(is_trip) * slot_hours).alias("hours_alone"),
        )
    )


def _summarize_reporting_gaps(
    gaps: DataFrame, weather: DataFrame, model_constants: DataFrame, settings: Settings
) -> DataFrame:
    """Summarize unknown and data-loss gaps per inverter, with expected energy for unknown gaps."""
    is_unknown, is_data_loss = (
        F.col("classification") == label for label in (UNKNOWN, DATA_LOSS)
    )
    is_long = F.col("hours") >= settings.long_silence / timedelta(hours=1)
    daylight_hours = F.col("daylight_intervals") * settings.grid.slot_hours
    gap_durations = gaps.groupBy(*INVERTER_KEY).agg(
        total(F.when(is_unknown, daylight_hours)).alias("hours_silent"),
        F.max(is_unknown & is_long).alias("long_silent"),
        total(F.when(is_data_loss & is_long, F.col("hours"))).alias("hours_unlinked"),
    )
    gap_slots = join_weather(
        expand_gaps(gaps.filter(is_unknown), settings), weather, "inner"
    )
    expected_kwh = (F.sum("expected_kw") * settings.grid.slot_hours).alias(
        "silence_kwh"
    )
    gap_energy = (
        with_expected_kw(gap_slots, model_constants, settings)
        .groupBy(*INVERTER_KEY)
        .agg(expected_kwh)
    )
    return gap_durations.join(gap_energy, INVERTER_KEY, "left")


def _count_power_without_sun_days(
    generation: DataFrame,
    weather: DataFrame,
    thresholds: DiagnosisThresholds,
    settings: Settings,
) -> DataFrame:
    """Count each inverter's days of sustained output at zero irradiation, and sum that energy."""
    zero_irradiation = weather.filter(
        (F.col("irradiation") <= 0) & settings.grid.is_daylight("date_time")
    )
    return (
        join_weather(
            generation.filter(F.col("ac_power") > 0), zero_irradiation, "inner"
        )
        .groupBy(*INVERTER_KEY, day_of())
        .agg(
            F.sum(interval_energy(settings)).alias("kwh"),
            F.count("*").alias("n_readings"),
        )
        .filter(F.col("n_readings") * settings.grid.slot_hours >= thresholds.dark_hours)
        .groupBy(*INVERTER_KEY)
        .agg(F.sum("kwh").alias("dark_kwh"), F.count("*").alias("dark_days"))
    )


def _inverter_window() -> WindowSpec:
    return Window.partitionBy(*INVERTER_KEY)


def _daily_decline_rate(level: Column) -> Column:
    window = _inverter_window().orderBy("day")
    return (F.lag(level).over(window) - level) / F.datediff(
        "day", F.lag("day").over(window)
    )


def _compute_daily_levels(
    day_parts: DataFrame, thresholds: DiagnosisThresholds
) -> DataFrame:
    """Compute the recurring shade loss and shade-corrected ``level`` of each running day."""
    running_parts = day_parts.filter(
        in_category(RUNNING) & (F.col("expected") > 0) & (F.col("actual") > 0)
    )
    performance_index = F.col("actual") / F.col("expected")
    ratio_to_best_part = performance_index / F.max(performance_index).over(
        Window.partitionBy(*INVERTER_DAY_KEY)
    )
    median_ratio = F.median("against_best_part").over(
        Window.partitionBy(*INVERTER_KEY, "part")
    )
    shade_factor = F.when(
        median_ratio < 1 - thresholds.shade_depth, median_ratio
    ).otherwise(1.0)
    level = F.sum("actual") / F.sum(F.col("expected") * F.col("lit"))
    # Detrend so that a steady decline is not treated as a shift, even if it is plant-wide.
    decline = F.greatest(F.median("fall").over(_inverter_window()), F.lit(0.0)) * F.col(
        "age"
    )
    baseline_level = F.median(F.col("level") + F.col("decline")).over(
        _inverter_window()
    ) - F.col("decline")
    return (
        running_parts.repartition(*INVERTER_KEY)
        .withColumn("against_best_part", ratio_to_best_part)
        .withColumn("lit", shade_factor)
        .groupBy(*INVERTER_DAY_KEY)
        .agg(
            F.sum("expected").alias("expected"),
            level.alias("level"),
            (level * F.sum(F.col("expected") * (1 - F.col("lit")))).alias("shade_kwh"),
            F.min(F.struct("lit", "part")).alias("darkest"),
        )
        .withColumn("age", F.datediff("day", F.min("day").over(_inverter_window())))
        .withColumn("fall", _daily_decline_rate(F.col("level")))
        .withColumn("decline", decline)
        .withColumn("shift", F.try_divide("level", baseline_level))
    )


def _compute_plant_wide_shifts(
    daily_levels: DataFrame, thresholds: DiagnosisThresholds
) -> DataFrame:
    """Compute the plant-wide shift factor from baseline per plant and day, or null if none."""
    shift = F.col("shift")
    shift_conditions = [
        shift < 1 - thresholds.common_shift,
        shift > 1 + thresholds.common_shift,
    ]
    factors = [
        F.when(
            _affects_plant(F.count_if(is_shifted), F.count("*"), thresholds),
            F.avg(F.when(is_shifted, shift)),
        )
        for is_shifted in shift_conditions
    ]
    return daily_levels.groupBy(*PLANT_DAY_KEY).agg(
        F.coalesce(*factors).alias("common")
    )


def _normalize_daily_levels(
    daily_levels: DataFrame, thresholds: DiagnosisThresholds
) -> DataFrame:
    """Add the level corrected for plant-wide shifts (``own``), its ``best`` and soiling rate."""
    window = _inverter_window()
    normalized_level = F.col("own")
    decline_rate = F.col("fall")
    median_rate = F.col("usual_fall")
    is_soiling = (median_rate >= thresholds.soiling_per_day) & (
        F.avg((decline_rate > 0).cast("int")).over(window)
        >= thresholds.soiling_falling_days
    )
    # Exclude step changes, such as rain or a string failure, so the remaining noise averages out.
    mean_inlier_rate = F.avg(
        F.when(
            F.abs(decline_rate - median_rate) <= thresholds.daily_noise, decline_rate
        )
    )
    soiling_rate = F.coalesce(mean_inlier_rate.over(window), median_rate)
    return (
        attach(
            daily_levels,
            _compute_plant_wide_shifts(daily_levels, thresholds),
            PLANT_DAY_KEY,
        )
        .withColumn("own", F.col("level") / F.coalesce("common", F.lit(1.0)))
        .withColumn("fall", _daily_decline_rate(normalized_level))
        .withColumn("usual_fall", F.median(decline_rate).over(window))
        .withColumns(
            {
                "best": F.percentile(normalized_level, BEST_DAYS_QUANTILE).over(window),
                "soiling_rate": F.when(
                    is_soiling & (soiling_rate > 0), soiling_rate
                ).otherwise(0.0),
            }
        )
    )


def _diagnose_running_faults(
    daily_levels: DataFrame, thresholds: DiagnosisThresholds
) -> DataFrame:
    """Attribute running losses to shade, sensor faults, soiling, failed strings or a weak array."""
    normalized_level = F.col("own")
    best_level = F.col("best")
    adjusted_expected = F.col("expected") * F.coalesce("common", F.lit(1.0))
    deficit = F.greatest(best_level - normalized_level, F.lit(0.0))
    soiling_deficit = F.least(deficit, F.col("soiling_rate") * F.col("age"))
    step_deficit = F.when(
        deficit - soiling_deficit >= thresholds.string_step, deficit - soiling_deficit
    )
    sensor_deficit = F.greatest(
        F.least(normalized_level, F.lit(1.0)) - F.col("level"), F.lit(0.0)
    )
    weak_array_deficit = F.when(best_level < thresholds.weak_level, 1 - best_level)
    return daily_levels.groupBy(*INVERTER_KEY).agg(
        F.sum("shade_kwh").alias("shade_kwh"),
        F.sum(F.col("expected") * sensor_deficit).alias("shifted_kwh"),
        F.sum(adjusted_expected * soiling_deficit).alias("soiling_kwh"),
        F.sum(adjusted_expected * step_deficit).alias("failed_strings_kwh"),
        F.sum(adjusted_expected * weak_array_deficit).alias("weak_array_kwh"),
        F.min("darkest").alias("darkest"),
        F.count("common").alias("shifted_days"),
        F.max("soiling_rate").alias("soiling_rate"),
        F.count(step_deficit).alias("step_days"),
        F.avg(step_deficit).alias("step_depth"),
        F.max(best_level).alias("best"),
    )


def _evidence_by_cause() -> dict[str, Column]:
    """Map each cause to an expression that formats its evidence message."""
    fmt = F.format_string
    step_pct = 100 * F.col("step_depth")
    best_pct = 100 * F.col("best")
    last_output_date = F.col("last_output").cast("date").cast("string")
    last_output_note = F.coalesce(
        F.concat(F.lit("after "), last_output_date), F.lit("nor at any other time")
    )
    drift_note = F.when(
        F.col("plant_sinks"), " in its whole plant; sensor drift would look alike"
    )
    return {
        "dead_inverter": fmt(
            "no output in its last %.1f sunny hours, %s", "hours_dead", last_output_note
        ),
        SILENCE: fmt(
            "silent for %.1f daylight hours that no counter explains", "hours_silent"
        ),
        "grid_outage": fmt(
            "down for %.1f sunny hours along with its plant", "hours_together"
        ),
        "trips": fmt("down for %.1f sunny hours on its own", "hours_alone"),
        "clipping": F.lit(
            "held at the plant's highest output while the sun allowed more"
        ),
        "shade": fmt(
            "%s output is usually %.0f%% below the best part of the day",
            F.col("darkest.part"),
            100 * (1 - F.col("darkest.lit")),
        ),
        "sensor_fault": fmt(
            "stuck or impossible weather on %d day(s); no sun measured during production on %d "
            "day(s); all inverters shifted together on %d day(s)",
            *map(F.zeroifnull, ["misread_days", "dark_days", "shifted_days"]),
        ),
        "soiling": fmt(
            "the level sinks by %.1f points a day%s",
            100 * F.col("soiling_rate"),
            drift_note.otherwise(""),
        ),
        "failed_strings": fmt(
            "%.0f points below its best level on %d day(s)", step_pct, "step_days"
        ),
        "weak_array": fmt(
            "reaches only %.0f%% of the standard on its best days", best_pct
        ),
    }


def _null_safe_sum(*columns: str) -> Column:
    return sum(map(F.zeroifnull, columns), F.lit(0.0))


def _rank_causes(
    inverter_losses: DataFrame, thresholds: DiagnosisThresholds
) -> DataFrame:
    """Rank each inverter's significant causes by lost energy; the top one is its likely cause."""
    evidence = _evidence_by_cause()
    loss_columns = [f"{cause}_kwh" for cause in evidence]
    total_kwh = _null_safe_sum("expected_kwh", "silence_kwh", "dark_kwh")
    expected_kwh = F.when(total_kwh > 0, total_kwh)
    candidates = [
        F.struct(
            F.col(loss_column).alias("kwh"),
            F.lit(cause).alias("cause"),
            message.alias("evidence"),
        )
        for loss_column, (cause, message) in zip(loss_columns, evidence.items())
    ]
    findings = F.filter(
        F.sort_array(F.array(*candidates), asc=False),
        lambda finding: finding["kwh"] >= thresholds.significant_loss * expected_kwh,
    )
    top_finding = F.get("findings", 0)
    fallback_cause = (
        F.when(F.col("long_silent"), SILENCE)
        .when(F.col("hours_unlinked") > 0, LOST_LINK)
        .when(expected_kwh.isNull(), NOT_ASSESSABLE)
        .otherwise(NO_FINDING)
    )
    lost_link_evidence = F.format_string(
        "silent for %.1f hours while its counter rose", "hours_unlinked"
    )
    fallback_evidence = F.when(F.col("long_silent"), evidence[SILENCE])
    fallback_evidence = fallback_evidence.when(
        F.col("hours_unlinked") > 0, lost_link_evidence
    )
    return (
        inverter_losses.fillna(0.0, loss_columns)
        .withColumn("findings", findings)
        .select(
            *INVERTER_KEY,
            F.coalesce(top_finding["cause"], fallback_cause).alias("likely_cause"),
            F.coalesce(top_finding["evidence"], fallback_evidence).alias("evidence"),
            (top_finding["kwh"] / expected_kwh).alias("share_of_expected"),
            F.concat_ws(",", F.slice("findings.cause", 2, len(loss_columns))).alias(
                "other_causes"
            ),
            "expected_kwh",
            *loss_columns,
        )
    )


def diagnose_root_causes(
    power: DataFrame,
    generation: DataFrame,
    weather: DataFrame,
    gaps: DataFrame,
    model_constants: DataFrame,
    thresholds: DiagnosisThresholds = DiagnosisThresholds(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per inverter with its likely cause, evidence and kWh attributed to each cause.

    ``model_constants`` holds each plant's model constants. An inverter with no expected power, as
    in a plant without weather data, is not assessable unless it has a long reporting gap.
    """
    sensor_faults = checkpoint(_find_sensor_fault_times(weather, thresholds, settings))
    day_parts = checkpoint(
        _aggregate_day_parts(power, sensor_faults, thresholds, settings)
    )
    daily_levels, inverter_energy, gaps = run_concurrently(
        power.sparkSession,
        lambda: checkpoint(_compute_daily_levels(day_parts, thresholds)),
        lambda: checkpoint(_aggregate_inverter_energy(day_parts)),
        lambda: checkpoint(gaps),
    )
    running_faults = checkpoint(
        _diagnose_running_faults(
            _normalize_daily_levels(daily_levels, thresholds), thresholds
        )
    )
    is_plant_declining = F.count_if(
        F.col("soiling_rate") > 0
    ) >= thresholds.plant_share * F.count("*")
    plant_trends = running_faults.groupBy(*PLANT_KEY).agg(
        is_plant_declining.alias("plant_sinks")
    )
    failures = checkpoint(_find_permanent_failures(inverter_energy, thresholds))
    inverter_losses = (
        generation.select(*INVERTER_KEY)
        .distinct()
        .join(inverter_energy, INVERTER_KEY, "left")
        .join(
            _classify_downtime(day_parts, failures, thresholds, settings),
            INVERTER_KEY,
            "left",
        )
        .join(attach(running_faults, plant_trends, PLANT_KEY), INVERTER_KEY, "left")
        .join(
            _summarize_reporting_gaps(gaps, weather, model_constants, settings),
            INVERTER_KEY,
            "left",
        )
        .join(
            _count_power_without_sun_days(generation, weather, thresholds, settings),
            INVERTER_KEY,
            "left",
        )
        .withColumn(
            "sensor_fault_kwh", _null_safe_sum("misread_kwh", "shifted_kwh", "dark_kwh")
        )
    )
    return _rank_causes(inverter_losses, thresholds)
