"""Streaming alerts for inverters that underperform for several consecutive days.

Whether a day counts as low depends on the plant's inverter with the best data coverage, and Spark
does not support keyed state after an aggregation, so the job uses two streams. The first aggregates
readings for open days and stores the low days as they close. The second reads that small table,
keeps state for each inverter in a run of consecutive low days, and is triggered whenever a day
closes. Only the second runs Python on the executors, which therefore need pandas and pyarrow.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from sunledger.functions.clock import (
    MICROS_PER_DAY,
    Period,
    day_of,
    from_micros,
    duration_to_micros,
    to_micros,
)
from sunledger.functions.numeric import holds, total
from sunledger.operators import losses
from sunledger.operators.cleaning import join_weather_subset
from sunledger.schemas import GENERATION, INVERTER_KEY, INVERTER_DAY_KEY
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.inputs import MAX_FILE_AGE
from sunledger.sources.tables import Warehouse
from sunledger.streaming.event_time import EVENT_TIME, Clock
from sunledger.streaming.runner import start_stream

UNDERPERFORMANCE_ALERTS = "underperformance_alerts"
OPEN_DAYS = "underperformance_open_days"
LOW_DAYS_TABLE = "underperformance_low_days"
RUNS_TABLE = "underperformance_runs"
PLANT_PEAKS_TABLE = "plant_peaks"

# Clock key for the last microsecond of the last closed day, stored with the latest reading time.
CLOSED = "closed"
MILLIS_PER_DAY = MICROS_PER_DAY // 1000


def stream_underperformance_alerts(
    readings: DataFrame,
    read_weather: Callable[[], DataFrame],
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Raise, extend and close alerts in ``underperformance_alerts`` for sustained runs of low days.

    Low days are defined as in ``expected_daily``, except that missing readings are not imputed.
    Each batch re-reads the weather and the ``kpi_plant`` and ``plant_peaks`` tables. A day closes
    once event time passes its end by the allowed lateness, after which its rows are stored
    separately as late data. An alert stays open while it ends on the most recently closed day.
    """
    clock = Clock(UNDERPERFORMANCE_ALERTS, warehouse, settings.allowed_lateness)
    open_days = warehouse.table(OPEN_DAYS)
    low_days = warehouse.table(LOW_DAYS_TABLE)

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        if clock.has_applied(batch_label):
            return
        max_time_aggs = to_micros(F.max("date_time")), F.unix_micros(F.max(EVENT_TIME))
        max_reading_time, max_event_time = batch_df.agg(*max_time_aggs).first()
        previous_cutoff = clock.times.get(CLOSED)
        cutoff = _get_last_closed_day(max_event_time, previous_cutoff, settings)
        should_finalize = (
            cutoff != previous_cutoff
            or not warehouse.table(UNDERPERFORMANCE_ALERTS).exists()
        )

        rows = batch_df.where(F.col("date_time").isNotNull()).drop(EVENT_TIME)
        is_late = holds(
            F.col("date_time") <= from_micros(F.lit(previous_cutoff).cast("long"))
        )
        clock.set_aside(GENERATION.name, rows.where(is_late), batch_label)
        if not open_days.has_applied(batch_label):
            batch_sums = _aggregate_daily_sums(
                rows.where(~is_late), read_weather(), warehouse, settings
            )
            daily_sums = checkpoint(
                _merge_daily_sums(
                    open_days.read_or_empty(batch_sums).unionByName(batch_sums)
                )
            )
            is_final = holds(
                F.col("day") <= day_of(from_micros(F.lit(cutoff).cast("long")))
            )
            # Write low days first: a replay must derive them from the sums before this update.
            if should_finalize:
                low_days.append(
                    _find_low_days(daily_sums.where(is_final), settings), batch_label
                )
            open_days.replace(daily_sums.where(~is_final), batch_label)
        if should_finalize:
            _start_run_tracking(warehouse, settings, cutoff).awaitTermination()
        clock.advance({GENERATION.name: max_reading_time, CLOSED: cutoff}, batch_label)

    stream = clock.with_ticks(GENERATION.name, readings)
    return start_stream(UNDERPERFORMANCE_ALERTS, stream, warehouse, apply_batch, every)


def _get_last_closed_day(
    event_time: int | None, previous_cutoff: int | None, settings: Settings
) -> int | None:
    if event_time is None:
        return previous_cutoff
    cutoff = (
        event_time - duration_to_micros(settings.allowed_lateness)
    ) // MICROS_PER_DAY * MICROS_PER_DAY - 1
    return cutoff if previous_cutoff is None else max(cutoff, previous_cutoff)


def _aggregate_daily_sums(
    readings: DataFrame, weather: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Count sunny readings and sum actual and expected power while running, per inverter-day."""
    batch_weather = weather.where(Period.of(readings).contains("date_time"))
    sunny_df = join_weather_subset(
        readings, batch_weather.where(losses.can_be_modelled(settings)), settings
    )
    models = losses.plant_models(
        warehouse.read("kpi_plant"), warehouse.read(PLANT_PEAKS_TABLE)
    )
    reported_df = sunny_df.withColumn("from_gap", F.lit(False))
    power_df = losses.expected_power(reported_df, checkpoint(models), settings)
    is_running = losses.in_category(losses.RUNNING)
    return power_df.groupBy(*INVERTER_KEY, day_of()).agg(
        F.count("*").alias("n_readings"),
        total(F.when(is_running, F.col("ac_power"))).alias("actual_kw"),
        total(F.when(is_running, F.col("expected_kw"))).alias("expected_kw"),
    )


def _merge_daily_sums(daily_sums: DataFrame) -> DataFrame:
    sum_aggs = [
        F.sum(name).alias(name)
        for name in daily_sums.columns
        if name not in INVERTER_DAY_KEY
    ]
    return daily_sums.groupBy(*INVERTER_DAY_KEY).agg(*sum_aggs)


def _find_low_days(daily_sums: DataFrame, settings: Settings) -> DataFrame:
    pi_running = F.try_divide("actual_kw", "expected_kw")
    daily_df = daily_sums.withColumns(
        {"sunny_intervals": F.col("n_readings"), "pi_running": pi_running}
    )
    low_days_df = losses.flag_complete_days(daily_df, settings).where(
        losses.is_low_day(settings)
    )
    return low_days_df.select(*INVERTER_DAY_KEY, "pi_running")


def _start_run_tracking(
    warehouse: Warehouse, settings: Settings, cutoff: int | None
) -> StreamingQuery:
    """Process new low days, then time out runs ended by a non-low day on or before ``cutoff``."""
    clock = Clock(RUNS_TABLE, warehouse, timedelta(0))
    low_days = warehouse.table(LOW_DAYS_TABLE)
    if cutoff is not None:
        clock.tick({LOW_DAYS_TABLE: cutoff + 1})
    reader = warehouse.spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    # Use the day's end as its event time, since the watermark cannot reach it until the day closes.
    low_days_df = (
        reader.schema(low_days.latest.schema)
        .parquet(low_days.path)
        .select(
            *INVERTER_KEY,
            F.unix_date("day").alias("day_number"),
            F.date_add("day", 1).cast("timestamp_ntz").alias("date_time"),
        )
    )
    runs = (
        clock.watermarked(LOW_DAYS_TABLE, low_days_df)
        .groupBy(*INVERTER_KEY)
        .applyInPandasWithState(
            _make_run_state_func(settings.sustained_days),
            outputStructType="plant_id bigint, source_key string, first int, last int, is_open boolean",
            stateStructType="first int, last int",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    alerts = runs.selectExpr(
        *INVERTER_KEY,
        "date_from_unix_date(first) AS period_start",
        "date_from_unix_date(last) AS period_end",
        "bigint(last - first + 1) AS low_pi_days",
        "is_open",
    )

    def write_alerts(batch_df: DataFrame, batch_label: str) -> None:
        # Checkpointing forces the batch to execute even on a replay, which commits the state.
        warehouse.table(UNDERPERFORMANCE_ALERTS).append(
            checkpoint(batch_df), batch_label
        )

    return start_stream(RUNS_TABLE, alerts, warehouse, write_alerts)


def _make_run_state_func(sustained_days: int) -> Callable:
    """Build the state function, nested so it is pickled by value for executors without sunledger.

    The state holds the first and last day of an inverter's current run. It times out and is removed
    when the next day closes without being low, whether the inverter recovered or stopped reporting.
    """

    def update_run_state(inverter_key, pdf_iter, state):
        import pandas as pd

        runs = [list(state.get)] if state.exists else []
        # Deduplicate, because retrying an interrupted write delivers the same days twice.
        for day in sorted({int(day) for pdf in pdf_iter for day in pdf["day_number"]}):
            if runs and day <= runs[-1][1] + 1:
                runs[-1][1] = max(runs[-1][1], day)
            else:
                runs.append([day, day])

        open_run = None if state.hasTimedOut else runs[-1]
        if open_run:
            state.update(tuple(open_run))
            state.setTimeoutTimestamp((open_run[1] + 2) * MILLIS_PER_DAY - 1)
        else:
            state.remove()
        sustained_runs = [run for run in runs if run[1] - run[0] + 1 >= sustained_days]
        if alerts := [(*inverter_key, *run, run is open_run) for run in sustained_runs]:
            yield pd.DataFrame(
                alerts, columns=[*INVERTER_KEY, "first", "last", "is_open"]
            )

    return update_run_state
