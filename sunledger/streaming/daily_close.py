"""Compute final daily KPIs from the reading and weather streams.

Both streams are aggregated in one-day tumbling windows and joined on the window. A reading only
updates its inverter's aggregates. The state store holds one row per device and open day, and
evicts a day once it closes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import MICROS_PER_DAY, day_of, from_micros
from sunledger.operators import kpis
from sunledger.schemas import GENERATION, INVERTER_KEY, PLANT_KEY, WEATHER
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.tables import Warehouse
from sunledger.streaming.event_time import EVENT_TIME, Clock, start_windowed

CLOSED_DAYS = "closed_days"
PLANT_CAPACITY = "plant_capacity"

# A stateful join cannot split skewed partitions at runtime, so salt every plant key up front.
PLANT_SALT_BUCKETS = 16


def start_daily_close_stream(
    readings: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each inverter's final daily energy, yield and performance ratio to ``closed_days``.

    A day closes once both streams pass its end plus the allowed lateness; later rows for it are
    quarantined. Capacities are read from ``plant_capacity`` at close time, and plants without one
    are omitted. Results match ``kpi_daily``, including on days without weather data.
    """
    clock = Clock(CLOSED_DAYS, warehouse, settings.allowed_lateness)
    table = warehouse.table(CLOSED_DAYS, "day")

    def write_batch(batch: DataFrame, label: str) -> None:
        if not (table.exists() and batch.isEmpty()):
            closed_days = batch.withColumn("pr_valid", kpis.is_valid_day(settings))
            daily_kpis = kpis.compute_daily_performance(
                closed_days, warehouse.read(PLANT_CAPACITY), settings
            )
            table.append(daily_kpis, label)

    def aggregate_daily(
        source: str, group_cols: list[str], aggregates: list[Column]
    ) -> DataFrame:
        rows = clock.watermarked(source, sources[source])
        return rows.groupBy(*group_cols, F.window(EVENT_TIME, "1 day")).agg(*aggregates)

    sources = {GENERATION.name: readings, WEATHER.name: weather}
    energy = aggregate_daily(
        GENERATION.name, INVERTER_KEY, kpis.energy_aggregates(settings)
    )
    insolation = aggregate_daily(
        WEATHER.name, PLANT_KEY, kpis.insolation_aggregates(settings)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(PLANT_SALT_BUCKETS - 1)))
    daily_totals = (
        energy.withColumn("salt", F.pmod(F.hash("source_key"), PLANT_SALT_BUCKETS))
        .join(
            insolation.withColumn("salt", all_salts),
            [*PLANT_KEY, "window", "salt"],
            "left",
        )
        .withColumn("day", day_of(from_micros(F.unix_micros("window.start"))))
        .drop("window", "salt")
    )
    return start_windowed(clock, daily_totals, sources, _end_of_day, write_batch, every)


def _end_of_day(micros: Column) -> Column:
    return micros - F.pmod(micros, MICROS_PER_DAY) + MICROS_PER_DAY
