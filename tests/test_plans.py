"""Test the physical plan properties that matter at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sunledger import Fleet
from sunledger.functions.joins import attach, salts_by_key, sample_join_keys
from sunledger.functions.sizing import SAMPLE_BYTES_KEY, fits_broadcast
from sunledger.operators import cleaning, gaps
from sunledger.queries import audits, kpis
from tests.frames import make_timestamp, make_fleet


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_audits_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(audits.zero_output_by_plant(spark, sample_dir))
    assert "EqualTo(ac_power,0.0)" in plan and "GreaterThan(irradiation,0.2)" in plan
    assert "dc_power" not in plan
    assert "ac_power" not in plan_of(audits.generation_profile(spark, sample_dir))


def test_cleaning_and_gap_detection_shuffle_readings_once(spark, sample_dir, plan_of):
    fleet = Fleet.from_folder(spark, sample_dir)
    for table in (fleet.generation_clean, fleet.gap_events):
        shuffles = re.findall(r"hashpartitioning\((.*?)\)", plan_of(table))
        assert len(shuffles) == 1 and "source_key" in shuffles[0]


def test_no_broadcast_above_threshold(cramped_spark, sample_dir, plan_of):
    fleet = Fleet.from_folder(cramped_spark, sample_dir)
    tables = [
        fleet.generation_clean,
        fleet.data_gaps,
        fleet.kpi_daily,
        fleet.expected_power,
    ]
    for table in [*tables, kpis.interval_status(cramped_spark, sample_dir)]:
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python", plan_of(table)
        )


def test_skewed_plant_is_spread_across_partitions(cramped_spark):
    session = cramped_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(9000).selectExpr("0L AS plant_id", "string(id) AS source_key")
    joined = attach(df, session.range(3).toDF("plant_id"), ["plant_id"])
    partition_counts = joined.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 3000


def test_aqe_can_split_skewed_salted_join_before_aggregation(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 90_000, numPartitions=6).selectExpr(
        "id div 100000 AS plant_id", "string(id div 100000) AS source_key", "id"
    )
    joined = attach(df, session.range(3).toDF("plant_id"), ["plant_id"], "left")
    totals = joined.groupBy("plant_id", "source_key").sum("id")
    totals.collect()
    assert "skew=true" in plan_of(totals)


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_salt_count_scales_with_key_frequency(spark):
    key = (
        F.when(F.col("id") < 500, -1).when(F.col("id") < 750, -2).otherwise(F.col("id"))
    )
    df = spark.range(1000).select(key.alias("plant_id"))
    assert sorted(salts_by_key(df, ["plant_id"]).values()) == [8, 16]


@pytest.fixture
def one_slot(without_broadcasts, tmp_path):
    """Enable key sampling and return one slot of readings with half the inverters in plant 0."""
    without_broadcasts.conf.set(SAMPLE_BYTES_KEY, "10000")
    without_broadcasts.conf.set("spark.sql.adaptive.enabled", "false")
    without_broadcasts.range(100_000).selectExpr(
        f"TIMESTAMP_NTZ '{make_timestamp('12:00')}' AS date_time",
        "id % 2 * (id % 1000) AS plant_id",
        "string(id) AS source_key",
        "double(id) AS total_yield",
    ).write.parquet(str(tmp_path / "readings"))
    return without_broadcasts.read.parquet(str(tmp_path / "readings"))


def test_hot_keys_are_sampled_before_any_shuffle(one_slot, plan_of):
    flagged_df = cleaning.flag_counter_faults(one_slot, may_flood=False)
    sample = sample_join_keys(flagged_df, ["plant_id"], "source_key")
    plan_details = plan_of(sample).partition("\n\n")[2]
    assert (
        plan_details.index("xxhash64") < plan_details.index("Exchange")
        and 300 < sample.count() < 3000
    )
    assert list(salts_by_key(sample, ["plant_id"]).values()) == [
        pytest.approx(16, abs=2)
    ]


def test_weather_join_spreads_hot_key_across_partitions(one_slot):
    weather_rows = [
        (make_timestamp("12:00"), plant, "s", 20.0, 25.0, 0.5) for plant in range(1000)
    ]
    joined = cleaning.join_weather(
        one_slot, make_fleet(one_slot.sparkSession, [], weather_rows).weather
    )
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count("irradiation").alias("n")
    )
    max_rows, total_rows = partition_counts.agg(F.max("n"), F.sum("n")).first()
    assert max_rows < 25_000 and total_rows == 100_000


def test_salted_join_matches_keys_of_different_types(without_broadcasts):
    df = without_broadcasts.range(99).selectExpr(
        "7L AS plant_id", "string(id) AS source_key"
    )
    lookup = without_broadcasts.range(9).selectExpr("int(id) AS plant_id")
    assert attach(df, lookup, ["plant_id"]).count() == 99


def test_gap_detection_scans_readings_twice(without_broadcasts, sample_dir, plan_of):
    fleet = Fleet.from_folder(without_broadcasts, sample_dir)
    df_class = type(fleet.generation)
    original_collect = df_class.collect
    original_write = DataFrameWriter.parquet
    with (
        patch.object(
            df_class, "collect", autospec=True, side_effect=original_collect
        ) as collect_spy,
        patch.object(
            DataFrameWriter, "parquet", autospec=True, side_effect=original_write
        ) as write_spy,
    ):
        fleet.data_gaps.collect()
    executed_dfs = [call.args[0] for call in collect_spy.call_args_list]
    executed_dfs += [call.args[0]._df for call in write_spy.call_args_list]
    assert "".join(map(plan_of, executed_dfs)).count("generation.parquet") == 2


def test_cleaning_shuffles_readings_at_most_twice(
    without_broadcasts, sample_dir, plan_of
):
    plan = plan_of(Fleet.from_folder(without_broadcasts, sample_dir).generation_clean)
    assert len(re.findall(r"Exchange\nInput .*ac_power", plan)) == 2


def test_sparse_plant_slots_are_not_broadcast(spark, plan_of):
    boundary_times = [make_timestamp("12:00"), make_timestamp("12:00", 365)]
    rows = [
        (time, plant, "a", 1.0, 1.0, 1.0, 1.0)
        for plant in range(2000)
        for time in boundary_times
    ]
    fleet = make_fleet(spark, rows)
    plan_tree = plan_of(gaps.find_missing_intervals(fleet.generation)).partition(
        "\n\n"
    )[0]
    assert (
        plan_tree.count("Generate") == 2 and plan_tree.count("BroadcastExchange") == 1
    )
    assert "Generate" not in plan_tree.partition("BroadcastExchange")[2]
    assert not fits_broadcast(gaps.expand_gaps(fleet.gap_events))
