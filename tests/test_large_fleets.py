"""Test large-fleet memory, disk and network usage on a small fleet with scaled-down limits."""

import re
import time
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from sunledger import Fleet
from sunledger.functions.joins import salts_by_key
from sunledger.functions.sizing import SAMPLE_BYTES_KEY, fits_broadcast
from sunledger.operators import availability, cleaning
from sunledger.queries import audits
from sunledger.queries.catalog import QUERIES
from sunledger.scratch import checkpoint
from sunledger.sources.inputs import input_path
from tests.frames import make_timestamp, make_fleet, collect_sorted

N_PLANTS, N_DAYS = 12, 7
N_SLOTS = N_DAYS * 96


@pytest.fixture(scope="module")
def regular_dir(spark, tmp_path_factory):
    """Write a highly compressible synthetic fleet with two inverters and one outage per plant."""
    folder = str(tmp_path_factory.mktemp("regular"))
    slots = spark.range(N_PLANTS * N_SLOTS, numPartitions=1).selectExpr(
        f"id div {N_SLOTS} AS plant_id",
        f"id % {N_SLOTS} AS slot",
        f"TIMESTAMP_NTZ '{make_timestamp('00:00', 1)}' + slot * INTERVAL 15 MINUTES AS date_time",
        "IF(slot % 96 BETWEEN 28 AND 68, 0.6D + slot % 3 / 10, 0D) AS sun",
    )
    readings = slots.selectExpr("*", "explode(array('a', 'b')) AS source_key")
    tables = {
        "generation": readings.filter(
            "source_key = 'a' OR slot NOT BETWEEN 40 AND 43"
        ).selectExpr(
            "date_time",
            "plant_id",
            "source_key",
            "sun * 100 AS dc_power",
            "sun * 97 + IF(slot = 4, 1, 0) AS ac_power",
            "0D AS daily_yield",
            "5D AS total_yield",
        ),
        "weather": slots.selectExpr(
            "date_time",
            "plant_id",
            "'sensor' AS source_key",
            "20D AS ambient_temperature",
            "25D + slot % 5 AS module_temperature",
            "sun AS irradiation",
        ),
        "dc_scale_factors": spark.range(1).selectExpr(
            "id AS plant_id", "10D AS scale_factor"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(input_path(folder, name))
    return folder


@pytest.fixture
def tight_spark(spark):
    """Return a session whose broadcast threshold fits the fleet's slots on disk, not in memory."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def sampling_spark(tight_spark):
    """Return a session that disables broadcasts and samples for hot keys, as for large tables."""
    tight_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tight_spark.conf.set(SAMPLE_BYTES_KEY, "1000")
    return tight_spark


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_broadcast_columns(plan: str) -> set[str]:
    inputs = re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_slots_are_not_broadcast_when_too_large_in_memory(
    tight_spark, regular_dir, plan_of
):
    fleet = Fleet.from_folder(tight_spark, regular_dir)
    assert fits_broadcast(fleet.weather)
    assert not {"left_number", "right_number"} & get_broadcast_columns(
        plan_of(fleet.data_gaps)
    )
    assert "irradiation" not in get_broadcast_columns(plan_of(fleet.generation_clean))
    assert (
        fleet.data_gaps.filter("scope = 'inverter' AND n_intervals = 4").count()
        == N_PLANTS
    )


def test_inverter_days_are_not_broadcast_when_too_large_in_memory(
    tight_spark, regular_dir, plan_of
):
    tight_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "6k")
    fleet = Fleet.from_folder(tight_spark, regular_dir)
    assert fits_broadcast(fleet.daily_availability)
    assert "sunny_intervals_up" not in get_broadcast_columns(plan_of(fleet.kpi_daily))


def test_outage_slots_are_not_broadcast(tight_spark, regular_dir, plan_of):
    tight_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    fleet = Fleet.from_folder(tight_spark, regular_dir)
    gaps = checkpoint(fleet.data_gaps.coalesce(1))
    assert fits_broadcast(gaps) and not fits_broadcast(fleet.weather)
    outages = availability.sunny_outages(gaps, fleet.weather)
    assert not get_broadcast_columns(plan_of(outages))
    assert outages.count() == 4 * N_PLANTS


def test_power_without_sun_is_detected_when_keys_are_sampled(
    sampling_spark, regular_dir
):
    actual = collect_sorted(audits.power_without_sun(sampling_spark, regular_dir))
    assert actual == [(plant, 1, 2, 1.0) for plant in range(N_PLANTS)]


def test_weather_subset_join_by_day_matches_join_by_timestamp(tight_spark):
    tight_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    times = [
        make_timestamp(time_str, day)
        for time_str in ("00:00", "12:00", "12:07", "23:45")
        for day in (0, 1)
    ]
    readings = [
        (time, plant, "a", 1.0, 1.0, 1.0, 1.0)
        for time in times
        for plant in (1, 2, None)
    ]
    weather_rows = [
        (time, 1, "s", None, 25.0, n / 10) for n, time in enumerate([*times[1:], None])
    ]
    weather_rows += [
        weather_rows[0],
        (make_timestamp("12:00"), None, "s", 20.0, 25.0, 0.5),
    ]
    fleet = make_fleet(tight_spark, readings + readings[:6], weather_rows)
    by_time = cleaning.join_weather(fleet.generation, fleet.weather, "inner")
    by_day = cleaning.join_weather_subset(fleet.generation, fleet.weather)
    assert (
        collect_sorted(by_day, *by_time.columns) == collect_sorted(by_time)
        and by_time.count() == 10
    )


@pytest.fixture
def plans_stored_by(plan_of):
    def capture_plans(query, *args) -> list[str]:
        plans = []
        original_write = DataFrameWriter.parquet

        def record_plan(writer, *paths, **options):
            plans.append(writer._df._jdf.queryExecution().explainString(mode))
            original_write(writer, *paths, **options)

        modes = args[0]._jvm.org.apache.spark.sql.execution.ExplainMode
        mode = modes.fromString("formatted")
        with patch.object(
            DataFrameWriter, "parquet", autospec=True, side_effect=record_plan
        ):
            result = query(*args)
        return [*plans, plan_of(result)]

    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "assumption_sensitivity",
        "daily_cross_validation",
        "model_validation",
        "model_accuracy",
        "holdout_days",
        "power_model_fit",
        "model_fit_points",
        "pr_vs_plant_average",
        "pr_range",
        "plant_daily_pr",
        "robust_power_model",
        "inverter_capacity",
        "plant_capacity",
        "healthy_readings",
        "daily_availability",
        "inverter_reliability",
        "inverter_ranking",
    ],
)
def test_sunny_readings_are_shuffled_once_after_filtering_night_rows(
    tight_spark, regular_dir, plans_stored_by, name
):
    plans = plans_stored_by(QUERIES[name], tight_spark, regular_dir)
    join_plans = [
        plan for plan in plans if "generation.parquet" in plan and "is_clean" in plan
    ]
    assert len(join_plans) == 1 and "_earliest" in get_broadcast_columns(join_plans[0])
    assert len(re.findall(r"\) Exchange\nInput .*ac_power", join_plans[0])) == 1


def test_calibration_joins_readings_once(tight_spark, regular_dir, plans_stored_by):
    plans = plans_stored_by(
        QUERIES["capacity_gamma_calibration"], tight_spark, regular_dir
    )
    assert sum("generation.parquet" in plan for plan in plans) == 1


def test_outages_run_gap_detection_once(tight_spark, regular_dir):
    fleet = Fleet.from_folder(tight_spark, regular_dir)
    with patch(
        "sunledger.functions.joins.salts_by_key", wraps=salts_by_key
    ) as salts_spy:
        assert fleet.sunny_outages.count() == 4 * N_PLANTS
    scanned_files = [
        file for call in salts_spy.call_args_list for file in call.args[0].inputFiles()
    ]
    assert scanned_files and not any(
        "generation.parquet" in file for file in scanned_files
    )
