"""SparkSession factory with recommended settings. The library also works with any other session."""

from pyspark.sql import SparkSession

SUGGESTED_CONF = {
    "spark.ui.enabled": "false",
    # Telemetry compresses to a few bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Full runs and micro-batches each reuse several hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when it is set by ``spark-submit``."""
    builder = SparkSession.builder.appName("sunledger").config(
        map=SUGGESTED_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
