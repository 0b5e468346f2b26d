"""Pre-ingestion checks for incoming files and messages."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import constraints, feed
from sunledger.plans.stages import open_fleet
from sunledger.schemas import GENERATION
from sunledger.scratch import checkpoint
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.csv_lines import parse_lines
from sunledger.sources.deliveries import find_line_faults
from sunledger.sources.inputs import read_input


def source_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived CSV lines that would fail to load, with the reason for each."""
    lines = read_input(spark, data_dir, "source_lines")
    manifest = read_input(spark, data_dir, "source_files")
    return find_line_faults(checkpoint(parse_lines(lines, manifest)))


def feed_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the generation table's constraints in the feed messages."""
    messages = read_input(spark, data_dir, "generation_feed")
    return feed.feed_constraint_violations(
        messages, read_input(spark, data_dir, "generation")
    )


def feed_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that would fail a bulk insert of the raw feed, with their row counts."""
    return constraints.check_constraints(
        read_input(spark, data_dir, "generation_feed"), GENERATION
    )


def gaps_after_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which gaps are backfilled by late-arriving feed readings, and the energy recovered."""
    late_readings = feed.latest_readings(read_input(spark, data_dir, "generation_feed"))
    fleet = open_fleet(spark, data_dir, settings)
    return feed.gaps_after_backfill(fleet.gap_events, late_readings, settings)
