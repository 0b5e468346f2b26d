"""Summaries returned by completed jobs. All metrics are read back from the stored tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.concurrency import run_concurrently
from sunledger.operators import cleaning, kpis, reports
from sunledger.schemas import PLANT_KEY, TELEMETRY_TABLES
from sunledger.scratch import checkpoint
from sunledger.sources.tables import Export, Table, Warehouse


def count_rows_and_plants(
    spark: SparkSession, tables: dict[str, Table | Export], name_column: str
) -> DataFrame:
    """Count rows and distinct plants per table, including empty ones, keyed by ``name_column``."""

    def read_plant_keys(name: str) -> DataFrame:
        return tables[name].read().select(F.lit(name).alias(name_column), *PLANT_KEY)

    plant_key_dfs = run_concurrently(
        spark, *[partial(read_plant_keys, name) for name in tables]
    )
    counts = (
        reduce(DataFrame.union, plant_key_dfs)
        .groupBy(name_column)
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct(*PLANT_KEY).alias("n_plants")
        )
    )
    table_names_df = spark.range(1).select(
        F.explode(F.lit(list(tables))).alias(name_column)
    )
    return table_names_df.join(counts, name_column, "left").fillna(0)


def get_table_counts(
    warehouse: Warehouse, names: list[str], name_column: str = "table_name"
) -> DataFrame:
    return count_rows_and_plants(
        warehouse.spark, {name: warehouse.table(name) for name in names}, name_column
    )


def _aggregate_gaps(gaps: DataFrame) -> DataFrame:
    agg_exprs = [
        F.count("*").alias("gap_events"),
        F.sum("n_intervals").alias("missing_intervals"),
    ]
    return gaps.groupBy(*PLANT_KEY).agg(*agg_exprs)


def summarize_validation(warehouse: Warehouse) -> DataFrame:
    """Summarize data quality per plant: flag counts, share of clean rows and gaps."""
    flag_counts = checkpoint(cleaning.flag_summary(warehouse.read("generation_clean")))
    fleet_clean_share = flag_counts.agg(
        F.try_divide(F.sum("clean_rows"), F.sum("n_rows"))
    ).scalar()
    return (
        flag_counts.withColumn("clean_share", F.col("clean_rows") / F.col("n_rows"))
        .withColumn("fleet_clean_share", fleet_clean_share)
        .drop("clean_rows")
        .join(_aggregate_gaps(warehouse.read("data_gaps")), PLANT_KEY, "left")
        .fillna(0, ["gap_events", "missing_intervals"])
    )


def summarize_kpis(warehouse: Warehouse) -> DataFrame:
    """Return each plant's main KPIs and the range of its inverters' performance ratios."""
    day_counts = (
        warehouse.read("kpi_daily")
        .groupBy(*PLANT_KEY)
        .agg(F.count("*").alias("inverter_days"))
    )
    return (
        warehouse.read("kpi_plant")
        .select(
            *PLANT_KEY,
            "n_inverters",
            "capacity_mwp",
            "energy_total_mwh",
            "availability",
            "pr"
        )
        .join(day_counts, PLANT_KEY, "left")
        .join(kpis.pr_range(warehouse.read("kpi_inverter")), PLANT_KEY, "left")
    )


def summarize_losses(warehouse: Warehouse) -> DataFrame:
    """Return each plant's energy losses by cause."""
    return reports.report_plant_losses(warehouse.read("expected_inverter"))


def with_plant_results(
    plants: DataFrame,
    kpi_plant: DataFrame,
    expected_inverter: DataFrame,
    loss_columns: list[str],
) -> DataFrame:
    """Left-join the main KPIs and the sums of ``loss_columns``; null where a plant has none."""
    plant_kpis = kpi_plant.select(*PLANT_KEY, "capacity_mwp", "pr", "availability")
    loss_totals = expected_inverter.groupBy(*PLANT_KEY).agg(
        *[F.sum(name).alias(name) for name in loss_columns]
    )
    return plants.join(plant_kpis, PLANT_KEY, "left").join(
        loss_totals, PLANT_KEY, "left"
    )


def plant_figures(
    read_table: Callable[[str], DataFrame], loss_columns: list[str]
) -> DataFrame:
    """Return reading and gap counts per plant, plus the metrics from ``with_plant_results``."""
    count_exprs = F.count("*").alias("n_readings"), F.count_if("is_clean").alias(
        "clean_readings"
    )
    reading_counts = (
        read_table("generation_clean").groupBy(*PLANT_KEY).agg(*count_exprs)
    )
    plants = reading_counts.join(
        _aggregate_gaps(read_table("data_gaps")), PLANT_KEY, "left"
    ).fillna(0)
    return with_plant_results(
        plants, read_table("kpi_plant"), read_table("expected_inverter"), loss_columns
    )


def summarize_plants(warehouse: Warehouse) -> DataFrame:
    """Summarize all three stages in one row per plant; missing KPIs or losses are null."""
    energy_columns = ["expected_mwh", "actual_mwh", "total_loss_mwh"]
    return plant_figures(warehouse.read, energy_columns).drop("missing_intervals")


def _read_row_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the source file of each row in both raw tables; empty until a file is loaded."""
    schema = "plant_id bigint, date_time timestamp_ntz, file_id bigint"
    empty_df = warehouse.spark.createDataFrame([], schema)
    lineage_dfs = [
        warehouse.table(table.name)
        .read_or_empty(empty_df)
        .select(F.lit(table.name).alias("target_table"), *empty_df.columns)
        for table in TELEMETRY_TABLES
    ]
    return reduce(DataFrame.union, lineage_dfs)


def build_load_report(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each delivered file's status and its row count in the raw tables."""
    counts = (
        _read_row_lineage(warehouse)
        .groupBy("file_id")
        .agg(F.count("*").alias("rows_loaded"))
    )
    return files.join(counts, "file_id", "left").fillna(0, "rows_loaded")


def summarize_loaded_plants(warehouse: Warehouse) -> DataFrame:
    """Return the file count, row count and time range per raw table and plant."""
    return (
        _read_row_lineage(warehouse)
        .groupBy("target_table", *PLANT_KEY)
        .agg(
            F.count_distinct("file_id").alias("n_files"),
            F.count("*").alias("n_rows"),
            F.min("date_time").alias("first_reading"),
            F.max("date_time").alias("last_reading"),
        )
    )
