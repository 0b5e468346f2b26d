"""JDBC source and sink for readings or dashboards backed by a relational database.

The database's JDBC driver jar must be on Spark's classpath.
"""

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunledger.functions.clock import Period
from sunledger.schemas import TelemetryTable


def day_predicates(period: Period) -> list[str]:
    """Return one ``date_time`` predicate per day, covering the period without gaps or overlaps."""
    return [
        f"date_time >= '{day} 00:00:00' AND date_time < '{day + timedelta(days=1)} 00:00:00'"
        for day in period.days
    ]


@dataclass(frozen=True)
class Database:
    """A JDBC URL and connection properties such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    batch_size: int = 10_000

    def read(
        self, spark: SparkSession, table: TelemetryTable, period: Period
    ) -> DataFrame:
        """Read a raw table for a period, with one query per day over parallel connections."""
        reader = spark.read.options(preferTimestampNTZ=True, fetchsize=self.batch_size)
        predicates = day_predicates(period)
        rows = reader.jdbc(
            self.url, table.name, predicates=predicates, properties=self.properties
        )
        return rows.coalesce(self.max_connections).to(StructType.fromDDL(table.schema))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a database table with ``rows`` using batched inserts."""
        write_options = {
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.max_connections),
        }
        rows.write.jdbc(self.url, name, "overwrite", write_options | self.properties)
