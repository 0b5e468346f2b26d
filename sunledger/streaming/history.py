"""Per-inverter reading history, used to find the neighbours of late-arriving readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.concurrency import run_concurrently
from sunledger.functions.clock import day_of
from sunledger.functions.joins import filter_by_keys
from sunledger.functions.series import with_lag_lead
from sunledger.schemas import INVERTER_KEY, INVERTER_DAY_KEY, READING_KEY
from sunledger.scratch import checkpoint
from sunledger.sources.tables import Warehouse

HISTORY_COLUMNS = [*READING_KEY, "total_yield"]


class ReadingHistory:
    """Stores readings by day, with an index of each inverter's latest reading and days with data.

    An in-order reading needs only the index. For a late reading, the index identifies the three
    days that can contain its neighbours, so the data read per batch does not grow with the history.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._readings = warehouse.table(f"{name}_history", "date_time")
        self._index = warehouse.table(f"{name}_index")

    def changed_steps(self, new_df: DataFrame) -> DataFrame:
        """Return readings that are new or directly follow a new one, each with its predecessor.

        Call this before ``record``.
        """
        timeline = new_df.withColumn("is_new", F.lit(True))
        if self._index.exists():
            timeline = timeline.unionByName(
                self._around(new_df).withColumn("is_new", F.lit(False))
            )
        lagged_df = with_lag_lead(
            timeline, INVERTER_KEY, ["date_time", "total_yield", "is_new"]
        )
        return lagged_df.filter(F.col("is_new") | F.col("previous_is_new"))

    def last_readings(self, new_df: DataFrame) -> DataFrame:
        """Return each inverter's latest reading timestamp across the history and ``new_df``."""
        combined_df = (
            self._index.read_or_empty(new_df)
            .select(*HISTORY_COLUMNS)
            .unionByName(new_df)
        )
        return combined_df.groupBy(*INVERTER_KEY).agg(
            F.max("date_time").alias("date_time")
        )

    def record(self, new_df: DataFrame, batch_label: str) -> None:
        latest_aggs = [
            F.max("date_time").alias("date_time"),
            F.max_by("total_yield", "date_time").alias("total_yield"),
        ]
        daily_df = new_df.groupBy(*INVERTER_KEY, day_of()).agg(*latest_aggs)
        index_entries = daily_df.select(*HISTORY_COLUMNS, F.array("day").alias("days"))
        all_days = F.array_distinct(F.flatten(F.collect_list("days"))).alias("days")

        def update_index() -> None:
            if not self._index.has_applied(batch_label):
                combined_df = self._index.read_or_empty(index_entries).unionByName(
                    index_entries
                )
                self._index.replace(
                    combined_df.groupBy(*INVERTER_KEY).agg(*latest_aggs, all_days),
                    batch_label,
                )

        run_concurrently(
            self._spark,
            lambda: self._readings.append(new_df, batch_label),
            update_index,
        )

    def _around(self, new_df: DataFrame) -> DataFrame:
        """Return a subset of stored readings that includes the neighbours of every new reading."""
        index, day = self._index.read(), F.col("day")
        candidate_days = F.array(
            F.array_max(F.filter("days", lambda d: d < day)),
            day,
            F.array_min(F.filter("days", lambda d: d > day)),
        )
        lookup_keys = checkpoint(
            new_df.groupBy(*INVERTER_KEY, day_of())
            .agg(F.min("date_time").alias("earliest_new"))
            .join(index, INVERTER_KEY)
            .filter(F.col("earliest_new") < F.col("date_time"))
            .select(
                *INVERTER_KEY, F.explode(F.array_compact(candidate_days)).alias("day")
            )
        )
        days = self._readings.days_of(lookup_keys.withColumnRenamed("day", "date_time"))
        history_df = self._readings.read(days).select("*", day_of())
        candidates_df = filter_by_keys(history_df, lookup_keys, INVERTER_DAY_KEY)
        return (
            index.select(*HISTORY_COLUMNS)
            .unionByName(candidates_df.drop("day"))
            .distinct()
        )
