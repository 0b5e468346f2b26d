"""Streaming alerts for power/weather mismatches, counter faults and silent inverters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.concurrency import run_concurrently
from sunledger.functions.clock import gap_exceeds, seconds_between
from sunledger.operators import cleaning
from sunledger.schemas import INVERTER_KEY, PLANT_TIME_KEY, READING_KEY
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.tables import UNDATED_PARTITION, Warehouse
from sunledger.streaming.history import HISTORY_COLUMNS, ReadingHistory
from sunledger.streaming.runner import start_stream

QUALITY_ALERTS = "quality_alerts"
PENDING_READINGS = "quality_alerts_parked"
COUNTER_FAULTS = "counter_faults"
SILENCE_ALERTS = "silence_alerts"


def _build_quality_alerts(matched: DataFrame, settings: Settings) -> DataFrame:
    alert_type = F.when(
        cleaning.is_zero_output_in_sun(settings), "zero_output_in_sun"
    ).when(cleaning.is_power_without_sun(), "power_without_sun")
    flagged = matched.filter(alert_type.isNotNull())
    return flagged.select(
        *READING_KEY, alert_type.alias("alert"), "ac_power", "irradiation"
    )


def start_quality_alerts_stream(
    readings: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Join both streams and append zero output in sun or power without sun to ``quality_alerts``.

    Readings without matching weather are buffered until it arrives. Readings with null or
    negative output are dropped, since they cannot trigger an alert in any weather.
    """
    alerts = warehouse.table(QUALITY_ALERTS, "date_time")
    weather_history = warehouse.table(f"{QUALITY_ALERTS}_weather", "date_time")
    pending_table = warehouse.table(PENDING_READINGS, "date_time")

    def apply_batch(batch: DataFrame, label: str) -> None:
        is_weather = F.col("source_key").isNull()
        can_alert = ~is_weather & (F.col("ac_power") >= 0)
        new_readings = batch.filter(can_alert).drop("irradiation")
        new_weather = checkpoint(
            batch.filter(is_weather).select(*PLANT_TIME_KEY, "irradiation")
        )
        days = alerts.days_of(batch) if alerts.exists() else []
        all_weather = weather_history.read_or_empty(new_weather, days).unionByName(
            new_weather
        )
        pending = (
            warehouse.read(PENDING_READINGS, days)
            if pending_table.exists()
            else new_readings.limit(0)
        )
        resolved = pending.join(new_weather, PLANT_TIME_KEY)
        matched = new_readings.join(all_weather, PLANT_TIME_KEY).unionByName(resolved)
        unmatched = new_readings.join(all_weather, PLANT_TIME_KEY, "left_anti")
        pending_updates = unmatched.withColumn("stands", F.lit(True)).unionByName(
            resolved.drop("irradiation"), allowMissingColumns=True
        )
        # Write alerts first: they must be computed from the other two tables' previous state.
        alerts.append(_build_quality_alerts(matched, settings), label)
        run_concurrently(
            warehouse.spark,
            lambda: pending_table.append(pending_updates, label),
            lambda: weather_history.append(new_weather, label),
        )

    combined = readings.select(*READING_KEY, "ac_power").unionByName(
        weather.select(*PLANT_TIME_KEY, "irradiation"), allowMissingColumns=True
    )
    return start_stream(QUALITY_ALERTS, combined, warehouse, apply_batch, every)


def start_counter_faults_stream(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track readings whose lifetime counter is zero or has decreased in ``counter_faults``.

    A late reading becomes the predecessor of the next one, which can add or retract a fault.
    """
    faults = warehouse.table(COUNTER_FAULTS, "date_time")
    history = ReadingHistory(warehouse, COUNTER_FAULTS)

    def apply_batch(batch: DataFrame, label: str) -> None:
        if not faults.has_applied(label):
            updates = (
                history.changed_steps(batch)
                .withColumn("stands", cleaning.is_counter_fault())
                .filter(F.col("stands") | ~F.col("is_new"))
                .select(
                    *HISTORY_COLUMNS,
                    F.col("previous_date_time").alias("previous_time"),
                    F.col("previous_total_yield").alias("previous_total"),
                    "stands",
                )
            )
            faults.append(updates, label)
        history.record(batch, label)

    projected = readings.select(*HISTORY_COLUMNS)
    return start_stream(COUNTER_FAULTS, projected, warehouse, apply_batch, every)


def _evaluate_silence_alerts(
    reading_pairs: DataFrame, last_readings: DataFrame, settings: Settings
) -> DataFrame:
    """Evaluate alerts for the gap before each changed reading and after each inverter's latest."""
    closed_gaps = reading_pairs.select(
        *INVERTER_KEY,
        F.col("previous_date_time").alias("silent_since"),
        F.col("date_time").alias("resumed_at"),
        F.col("date_time").alias("until"),
        "is_new",
    )
    open_gaps = last_readings.select(
        *INVERTER_KEY,
        F.col("date_time").alias("silent_since"),
        last_readings.agg(F.max("date_time")).scalar().alias("until"),
        F.lit(False).alias("is_new"),
    )
    return (
        closed_gaps.unionByName(open_gaps, allowMissingColumns=True)
        .withColumn("stands", gap_exceeds("silent_since", "until", settings.silence))
        .filter(F.col("stands") | ~F.col("is_new"))
        .select(
            *INVERTER_KEY,
            "silent_since",
            "resumed_at",
            seconds_between("silent_since", "until").alias("silent_seconds"),
            F.col("resumed_at").isNull().alias("is_open"),
            "stands",
        )
    )


def _drop_noop_alert_updates(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Drop retractions of open alerts that don't exist, to avoid a row per inverter per batch."""
    is_open_retraction = F.col("is_open") & ~F.col("stands")
    if not warehouse.table(SILENCE_ALERTS).exists():
        return updates.filter(~is_open_retraction)
    open_alerts = warehouse.read(SILENCE_ALERTS, [UNDATED_PARTITION])
    flagged = updates.join(
        open_alerts.selectExpr(*INVERTER_KEY, "true AS was_open"), INVERTER_KEY, "left"
    )
    return flagged.filter(~is_open_retraction | F.col("was_open")).drop("was_open")


def start_silence_alerts_stream(
    readings: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain open and closed alerts for silent inverters in ``silence_alerts``.

    Open gaps are measured against the fleet's latest event time, so a replay gives the same alerts
    as a live run. Alerts are partitioned by closing day; open ones go in the undated partition.
    """
    alerts = warehouse.table(SILENCE_ALERTS, "resumed_at")
    history = ReadingHistory(warehouse, SILENCE_ALERTS)

    def apply_batch(batch: DataFrame, label: str) -> None:
        if not alerts.has_applied(label):
            last_readings = checkpoint(history.last_readings(batch))
            updates = _evaluate_silence_alerts(
                history.changed_steps(batch), last_readings, settings
            )
            alerts.append(_drop_noop_alert_updates(updates, warehouse), label)
        history.record(batch, label)

    projected = readings.select(*HISTORY_COLUMNS)
    return start_stream(SILENCE_ALERTS, projected, warehouse, apply_batch, every)
