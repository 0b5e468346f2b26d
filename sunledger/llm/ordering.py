"""Distributed prefix sums over a globally sorted DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sunledger.llm.batches import lengths_to_offsets
from sunledger.scratch import checkpoint


def with_prefix_sums(
    df: DataFrame, sort_keys: list[Column | str], **sum_columns: str
) -> DataFrame:
    """For each ``name=column``, add the exclusive prefix sum of that integer column as ``name``.

    Rows are range-partitioned, sorted and summed within each partition, then one row per partition
    is collected to compute the offsets. Ties are ordered arbitrarily; heavily repeated keys need a
    tie-breaker to avoid skew. Range partitioning samples ``df`` first, so it should be cheap to
    read twice.
    """

    def sum_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(sum_columns, 0)
        for batch in batches:
            for name, column in sum_columns.items():
                prefix_sums = running_totals[name] + lengths_to_offsets(
                    batch[column].to_numpy()
                )
                running_totals[name] = prefix_sums[-1]
                batch = batch.append_column(name, pa.array(prefix_sums[:-1]))
            yield batch

    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = StructType(
        [*df.schema, *(StructField(name, LongType()) for name in sum_columns)]
    )
    local_sums = sorted_df.mapInArrow(sum_within_partition, schema)
    local_sums = checkpoint(local_sums.withColumn("_range", F.spark_partition_id()))

    sum_exprs = [F.sum(column).alias(name) for name, column in sum_columns.items()]
    partition_totals = (
        local_sums.groupBy("_range").agg(*sum_exprs).toArrow().sort_by("_range")
    )
    offsets = {
        f"_{name}": lengths_to_offsets(np.asarray(partition_totals[name]))[:-1]
        for name in sum_columns
    }
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_range": partition_totals["_range"], **offsets})
    )
    return local_sums.join(F.broadcast(offsets_df), "_range").select(
        *df.columns,
        *((F.col(name) + F.col(f"_{name}")).alias(name) for name in sum_columns),
    )
