"""Helpers for building small typed DataFrames and Arrow tables from Python rows."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sunledger import Fleet
from sunledger.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
MIDNIGHT = datetime(2025, 3, 30)
SLOT = timedelta(minutes=15)


def make_timestamp(time_of_day: str, day_offset: int = 0) -> datetime:
    """Return the timestamp at ``time_of_day``, ``day_offset`` days after the DST change date."""
    return datetime.fromisoformat(f"{MIDNIGHT.date()} {time_of_day}") + timedelta(
        days=day_offset
    )


def make_arrow_table(schema: str, rows) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_fleet(
    spark: SparkSession, generation, weather=(), scale_factors=(), **options
) -> Fleet:
    return Fleet(
        make_df(spark, INPUT_SCHEMAS["generation"], generation),
        make_df(spark, INPUT_SCHEMAS["weather"], weather),
        make_df(spark, INPUT_SCHEMAS["dc_scale_factors"], scale_factors),
        **options,
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted by each column in order."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.sort(*selected_df.columns).collect()]
