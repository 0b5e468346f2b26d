"""Test cross-table invariants that must hold regardless of row order and partitioning."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunledger import Fleet, Warehouse
from sunledger.operators import availability, gaps, losses, reports
from sunledger.plans.stages import DERIVED_TABLES, run_stages
from sunledger.schemas import INVERTER_KEY, READING_KEY
from tests.comparison import assert_same_rows
from tests.frames import MIDNIGHT, SLOT, make_fleet, collect_sorted


@pytest.fixture(scope="module")
def fleet(spark, awkward_dir):
    return Fleet.from_folder(spark, awkward_dir)


def test_every_slot_is_either_a_reading_or_in_exactly_one_gap(fleet):
    grid = fleet.settings.grid
    reported = fleet.generation.filter(grid.is_on_grid("date_time")).select(
        *READING_KEY
    )
    slots = reported.union(gaps.expand_gaps(fleet.data_gaps).select(*READING_KEY))
    counts = slots.groupBy(*INVERTER_KEY).agg(
        F.count("*"), F.count_distinct("date_time")
    )
    n_slots = len(grid.slots_in(fleet.period))
    assert {row[2:] for row in counts.collect()} == {(n_slots, n_slots)}


def test_every_inverter_has_a_status_for_each_sunny_interval(fleet):
    status = availability.classify_intervals(
        fleet.generation, fleet.data_gaps, fleet.weather, fleet.period
    )
    sunny_counts = dict(
        collect_sorted(
            fleet.weather.filter("irradiation > 0.1").groupBy("plant_id").count()
        )
    )
    assert all(
        n == sunny_counts[plant]
        for plant, _, n in collect_sorted(status.groupBy(*INVERTER_KEY).count())
    )


def test_downtime_events_sum_to_downtime_loss(fleet):
    events = losses.find_downtime_events(fleet.expected_power).groupBy(*INVERTER_KEY)
    event_totals = events.agg((F.sum("lost_kwh") / 1000).alias("downtime_loss_mwh"))
    inverter_totals = fleet.expected_inverter.select(*event_totals.columns)
    assert_same_rows(
        *[df.filter("downtime_loss_mwh != 0") for df in (event_totals, inverter_totals)]
    )


def test_sustained_periods_sum_to_sustained_days(fleet):
    periods = (
        reports.report_sustained_periods(fleet.expected_daily)
        .groupBy(*INVERTER_KEY)
        .sum("low_pi_days")
    )
    flagged = reports.report_sustained_inverters(fleet.expected_inverter)
    assert (
        collect_sorted(periods)
        == collect_sorted(flagged, *INVERTER_KEY, "sustained_days")
        != []
    )


def test_results_do_not_depend_on_row_order_or_partitioning(fleet):
    generation = fleet.generation.repartition(7, "ac_power")
    shuffled = Fleet(generation, fleet.weather.repartition(3), fleet.scale_factors)
    assert_same_rows(shuffled.kpi_inverter, fleet.kpi_inverter)
    assert_same_rows(shuffled.expected_daily, fleet.expected_daily)


def test_every_stored_column_is_documented(fleet):
    table_docs = (Path(__file__).parents[1] / "docs" / "tables.md").read_text(
        encoding="utf-8"
    )
    sections = {
        text.split()[0]: re.findall(r"`(\w+)`", text)
        for text in table_docs.split("### ")[1:]
    }
    for name in DERIVED_TABLES:
        assert set(getattr(fleet, name).columns) <= set(sections[name])


def generate_random_telemetry(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate five days of telemetry with flat counters and random starts, ends and gaps."""
    irradiation = [rng.uniform(0.5, 1) * (26 < n % 96 < 72) for n in range(480)]
    weather = [
        (MIDNIGHT + n * SLOT, 1, "s", 20.0, 20 + 20 * g, g)
        for n, g in enumerate(irradiation)
    ]
    generation = []
    for source_key in "abcdef":
        start, gap_start, end = (
            rng.randrange(70),
            rng.randrange(480),
            rng.randrange(410, 480),
        )
        slots = [n for n in range(start, end) if not gap_start <= n < gap_start + 20]
        times = {n: MIDNIGHT + n * SLOT for n in slots}
        for edge_slot in (max(start - 15, 0), min(end + 15, 479)):
            times[edge_slot] = (
                MIDNIGHT + edge_slot * SLOT + timedelta(minutes=rng.choice([0, 7, 7]))
            )
        for n, time in times.items():
            dc = 1000 * irradiation[n] * rng.uniform(0.9, 1)
            generation.append((time, 1, source_key, 10 * dc, 0.97 * dc, 0.0, 100.0))
    return generation, weather


@settings(max_examples=2, deadline=None, phases=[Phase.generate])
@given(st.integers())
def test_directly_computed_tables_match_stage_outputs(spark, seed):
    fleet = make_fleet(
        spark, *generate_random_telemetry(random.Random(seed)), [(1, 10.0)]
    )
    warehouse = Warehouse.open(spark)
    run_stages(fleet, warehouse)
    for name in DERIVED_TABLES:
        assert_same_rows(getattr(fleet, name), warehouse.read(name))
