"""Test the generic helper functions against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunledger import Grid, Period
from sunledger.functions.clock import hour_start, seconds_between
from sunledger.functions.joins import asof_join, attach
from sunledger.functions.numeric import round_for_display
from sunledger.functions.quantiles import group_quantiles, series_median
from sunledger.functions.ranking import top_k_per_group, with_position, with_rank
from sunledger.functions.series import (
    has_oversized_series,
    find_gaps,
    build_time_grid,
    with_lag_lead,
)
from tests.frames import MIDNIGHT, SLOT, make_timestamp, make_df, collect_sorted


def make_skewed_rows(seed: int) -> list[tuple]:
    """Build (group, label, value) rows with a hot key, many ties, nulls and extreme values."""
    rng = random.Random(seed)
    edge_values = [None, 0.0, -0.0, 1.0, 1.0, 1.0, -3.5, 1e300, -1e300, 5e-324]
    rows = [
        (
            rng.choice([0, 0, 0, 1, 2]),
            f"n{n}",
            rng.choice([*edge_values, *[rng.gauss(1, 1e-5)] * 10]),
        )
        for n in range(400)
    ]
    return [*rows, (3, "only", 2.0), *[(4, f"null{n}", None) for n in range(5)]]


VALUES_SCHEMA = "plant_id bigint, source_key string, value double"


def test_rounds_half_away_from_zero_despite_float_error(spark):
    cases = [
        (0.25, 0.3),
        (-0.25, -0.3),
        (0.35 - 1e-15, 0.4),
        (0.34999, 0.3),
        (None, None),
    ]
    df = make_df(spark, "x double, wanted double", cases).select(
        round_for_display("x", 1), "wanted"
    )
    assert all(row.x == row.wanted for row in df.collect())


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(make_timestamp("01:45"), make_timestamp("02:30:00.9"))],
    )
    assert df.select(seconds_between("a", "b"), hour_start("b")).first() == (
        2700,
        make_timestamp("02:00"),
    )
    slots = build_time_grid(spark, Period(MIDNIGHT.date(), MIDNIGHT.date()), Grid())
    assert collect_sorted(slots) == [(MIDNIGHT + n * SLOT,) for n in range(96)]


def test_daylight_bounds_are_inclusive(spark):
    cases = {
        "05:59:59.9": False,
        "06:00": True,
        "18:30": True,
        "18:30:00.000001": False,
    }
    df = make_df(
        spark, "t timestamp_ntz", [(make_timestamp(time_str),) for time_str in cases]
    )
    daylight_df = df.select("t", Grid().is_daylight("t").alias("lit"))
    assert [is_daylight for _, is_daylight in collect_sorted(daylight_df)] == list(
        cases.values()
    )


def test_slot_length_must_evenly_divide_a_day():
    with pytest.raises(ValueError, match="whole slots"):
        Grid(slot_minutes=7)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    devices=st.lists(
        st.sets(st.integers(-10, 155), min_size=1, max_size=90), min_size=6, max_size=9
    ),
    first_day=st.sampled_from([date(1969, 12, 31), MIDNIGHT.date()]),
)
def test_find_gaps_matches_brute_force(spark, devices, first_day):
    grid = Grid(slot_minutes=60, daylight_start=time(5, 30), daylight_end=time(19, 10))
    start = datetime.combine(first_day, time())
    step = timedelta(minutes=20)
    rows = [
        (n, start + t * step, float(t))
        for n, ticks in enumerate(devices)
        for t in ticks
    ]
    readings = make_df(
        spark, "device bigint, date_time timestamp_ntz, tick double", rows
    )
    period = Period(first_day, first_day + timedelta(days=1))
    gaps = find_gaps(readings, ["device"], grid, period, bracket=F.col("tick"))
    gaps = gaps.withColumn(
        "lit", grid.daylight_slots(F.col("first_slot"), F.col("last_slot"))
    )

    expected = []
    for n, ticks in enumerate(devices):
        missing = [hour for hour in range(48) if 3 * hour not in ticks]
        for gap in np.split(missing, np.flatnonzero(np.diff(missing) > 1) + 1):
            hours = [int(hour) for hour in gap]
            for hour in hours:
                before = max(
                    (tick for tick in ticks if tick < 3 * hours[0]), default=None
                )
                after = min(
                    (tick for tick in ticks if tick > 3 * hours[-1]), default=None
                )
                n_daylight = sum(6 <= gap_hour % 24 <= 19 for gap_hour in hours)
                expected.append((n, start + 3 * hour * step, before, after, n_daylight))
    assert (
        collect_sorted(
            grid.expand(gaps), "device", "date_time", "before", "after", "lit"
        )
        == expected
    )


def make_high_frequency_readings(spark):
    """Return (rows, DataFrame) for one device reporting every second and one reporting twice."""
    rng = random.Random(6)
    rows = [
        (1, MIDNIGHT + timedelta(seconds=n), rng.choice([None, n / 2]))
        for n in range(500)
    ]
    rows += [(2, MIDNIGHT, 7.0), (2, MIDNIGHT + SLOT, 8.0)]
    return rows, make_df(
        spark, "device bigint, date_time timestamp_ntz, value double", rows
    )


def test_lag_lead_crosses_partition_boundaries_of_oversized_series(any_spark):
    rows, readings = make_high_frequency_readings(any_spark)
    expected = []
    for device in (1, 2):
        device_rows = [row for row in rows if row[0] == device]
        values = [None, *[value for *_, value in device_rows], None]
        expected += [
            (*row, values[n], values[n + 2]) for n, row in enumerate(device_rows)
        ]
    assert (
        collect_sorted(with_lag_lead(readings, ["device"], ["value"], ["value"]))
        == expected
    )


def test_only_oversized_series_are_split(spark, cramped_spark):
    rows, readings = make_high_frequency_readings(cramped_spark)
    assert has_oversized_series(readings, ["device"])
    assert not has_oversized_series(
        readings.filter("second(date_time) = 0"), ["device"]
    )
    assert not has_oversized_series(make_high_frequency_readings(spark)[1], ["device"])
    values = [value for device, _, value in rows if device == 1 and value is not None]
    medians = series_median(readings, ["device"], F.col("value"), "median")
    assert collect_sorted(medians) == [(1, len(values), np.median(values)), (2, 2, 7.5)]


def test_quantiles_are_exact(any_spark):
    rows = make_skewed_rows(1)
    probabilities = {"low": 0.0, "p05": 0.05, "mid": 0.5, "p80": 0.8, "high": 1.0}
    quantiles_df = group_quantiles(
        make_df(any_spark, VALUES_SCHEMA, rows),
        ["plant_id"],
        F.col("value"),
        probabilities,
    )
    results = collect_sorted(quantiles_df)
    assert [group for group, *_ in results] == [0, 1, 2, 3, 4]
    for group, n_values, *quantiles in results:
        values = [value for key, _, value in rows if key == group and value is not None]
        assert n_values == len(values)
        if values:
            assert quantiles == pytest.approx(
                np.quantile(values, [*probabilities.values()]), rel=1e-14
            )
        else:
            assert quantiles == [None] * 5


def test_ties_get_min_rank_and_nulls_rank_last(any_spark):
    rows = make_skewed_rows(2)
    ranked = with_rank(
        make_df(any_spark, VALUES_SCHEMA, rows), ["plant_id"], F.col("value"), "rank"
    )

    def compute_rank(group, value):
        group_values = [
            other for key, _, other in rows if key == group and other is not None
        ]
        return 1 + sum(value is None or other > value for other in group_values)

    expected = sorted(
        (label, compute_rank(group, value)) for group, label, value in rows
    )
    assert collect_sorted(ranked, "source_key", "rank") == expected


def test_row_numbers_are_consecutive(any_spark):
    rows = [row for row in make_skewed_rows(3) if row[2] is not None]
    order = [F.desc("value"), F.asc("source_key")]
    df = make_df(any_spark, VALUES_SCHEMA, rows)
    group_counts, expected = defaultdict(int), []
    for group, label, _ in sorted(rows, key=lambda row: (-row[2], row[1])):
        group_counts[group] += 1
        expected.append((label, group_counts[group]))
    numbered_df = with_position(df, ["plant_id"], order, "place")
    assert collect_sorted(numbered_df, "source_key", "place") == sorted(expected)
    top_k_df = top_k_per_group(df, ["plant_id"], order, 2, "place")
    assert collect_sorted(top_k_df, "source_key", "place") == sorted(
        row for row in expected if row[1] <= 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_attach_matches_plain_join(any_spark, how):
    df = make_df(any_spark, VALUES_SCHEMA, [*make_skewed_rows(4), (None, None, 1.0)])
    tags = [(0, "x"), (0, "y"), (3, "z"), (9, "w")]
    lookup = make_df(any_spark, "plant_id bigint, tag string", tags)
    expected = df.join(lookup, "plant_id", how)
    assert collect_sorted(attach(df, lookup, ["plant_id"], how)) == collect_sorted(
        expected
    )


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_finds_the_nearest_row_across_days(spark, direction, strict):
    rng = random.Random(5)
    times = [MIDNIGHT + timedelta(hours=7 * step) for step in range(60)]
    left = [
        (n, rng.choice([1, 2, 3, None]), rng.choice([*times, None])) for n in range(300)
    ]
    right = [
        (key, right_ts, rng.choice([None, rng.random()]))
        for key in (1, 2, None)
        for right_ts in [*rng.sample(times[10:50], 9), None]
    ]
    joined = asof_join(
        make_df(spark, "n bigint, key bigint, asked timestamp_ntz", left),
        make_df(spark, "key bigint, found timestamp_ntz, value double", right),
        ["key"],
        "asked",
        "found",
        direction,
        strict,
    )

    def find_nearest(key, left_ts):
        sign = 1 if direction == "backward" else -1
        candidates = [
            (sign * (left_ts - right_ts).total_seconds(), right_ts, value)
            for right_key, right_ts, value in right
            if None not in (key, left_ts, right_ts) and right_key == key
        ]
        matches = [
            row for row in candidates if row[0] > 0 or (row[0] == 0 and not strict)
        ]
        return min(matches)[1:] if matches else (None, None)

    assert collect_sorted(joined, "n", "found", "value") == [
        (n, *find_nearest(key, t)) for n, key, t in left
    ]
