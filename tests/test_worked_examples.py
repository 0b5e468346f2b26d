"""Check hand-calculated results to catch errors shared by the code and its SQL definition."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sunledger import Grid, Period, Settings
from sunledger.operators import charts, gaps, kpis, losses, models, reports
from sunledger.operators.audits import counters, coverage, power, sensors
from tests.frames import (
    MIDNIGHT,
    SLOT,
    make_timestamp,
    make_fleet,
    make_df,
    collect_sorted,
)

HEALTHY_READINGS_SCHEMA = (
    "plant_id bigint, source_key string, date_time timestamp_ntz, irradiation double, "
    "module_temperature double, ac_power double, expected_kw double"
)


def make_date(day_offset: int):
    return MIDNIGHT.date() + timedelta(days=day_offset)


def test_flags_and_corrections(spark):
    cases = [
        # time, raw DC, AC, counter, irradiation, flags, is_clean
        ("10:00", 10000.0, 980.0, 100.0, 0.8, set(), True),
        ("10:15", 0.0, 0.0, 100.0, 0.2, set(), True),
        ("10:30", 0.0, 0.0, 100.0, 0.21, {"zero_output_in_sun"}, False),
        ("10:45", 100.0, 9.0, 90.0, 0.0, {"power_without_sun", "counter_fault"}, False),
        ("11:00", 5000.0, 490.0, 0.0, 0.5, {"counter_fault"}, True),
        ("11:15", 5000.0, 490.0, 300.0, None, {"no_weather"}, False),
        ("11:30", -10.0, -1.0, None, 0.5, set(), True),
        ("11:45", None, None, 200.0, 0.5, set(), True),
    ]
    fleet = make_fleet(
        spark,
        [
            (make_timestamp(time_str), 1, "a", dc, ac, 0.0, counter)
            for time_str, dc, ac, counter, *_ in cases
        ],
        [
            (make_timestamp(case[0]), 1, "s", 20.0, 25.0, case[4])
            for case in cases
            if case[4] is not None
        ],
        [(1, 10.0)],
    )
    rows = fleet.generation_clean.sort("date_time").collect()
    for row, (_, dc, ac, _, _, expected_flags, is_clean) in zip(
        rows, cases, strict=True
    ):
        actual_flags = {
            name[5:]
            for name, value in row.asDict().items()
            if name[:5] == "flag_" and value
        }
        assert (actual_flags, row.is_clean) == (
            expected_flags | {"dc_rescaled"},
            is_clean,
        )
        assert (row.dc_power_raw, row.dc_power) == (dc, dc and dc / 10)
        assert row.energy_kwh == (ac and ac / 4)


def test_gap_scope_and_classification(spark):
    cases = [
        # first and last missing slot, counter before and after, slots, daylight slots, scope, class
        ("00:00", "00:15", None, 100.0, 2, 0, "inverter", gaps.NIGHT_ONLY),
        ("02:00", "02:30", 100.0, 100.0, 3, 0, "mixed", gaps.NIGHT_ONLY),
        ("05:45", "06:00", 100.0, 100.0, 2, 1, "inverter", gaps.POSSIBLE_OUTAGE),
        ("10:00", "10:45", 150.0, 600.0, 4, 4, "inverter", gaps.DATA_LOSS),
        ("12:00", "12:00", None, 650.0, 1, 1, "inverter", gaps.UNKNOWN),
        ("14:00", "14:00", 0.0, 700.0, 1, 1, "inverter", gaps.UNKNOWN),
        ("16:00", "16:00", 800.0, 750.0, 1, 1, "inverter", gaps.UNKNOWN),
        ("18:30", "23:45", 900.0, None, 22, 1, "inverter", gaps.UNKNOWN),
    ]
    slots = [MIDNIGHT + n * SLOT for n in range(96)]
    counter_by_ts = dict.fromkeys(slots, 100.0)
    for start, end, before, after, *_ in cases:
        counter_by_ts.update(
            {make_timestamp(start) - SLOT: before, make_timestamp(end) + SLOT: after}
        )
        counter_by_ts = {
            ts: counter_by_ts[ts]
            for ts in counter_by_ts.keys() & slots
            if not make_timestamp(start) <= ts <= make_timestamp(end)
        }
    # Off-grid readings: 09:50 supplies the counter before the gap; 10:20 must not split the gap.
    counter_by_ts |= {
        make_timestamp("09:45"): 100.0,
        make_timestamp("09:50"): 150.0,
        make_timestamp("10:20"): 300.0,
    }
    rows = [(ts, 1, "A", 0.0, 0.0, 0.0, value) for ts, value in counter_by_ts.items()]
    rows += [
        (ts, 1, "B", 0.0, 0.0, 0.0, 1.0)
        for ts in slots
        if ts not in (make_timestamp("02:00"), make_timestamp("02:15"))
    ]

    gaps_df = make_fleet(spark, rows).data_gaps
    columns = ["gap_start", "gap_end", "total_before", "total_after", "n_intervals"]
    columns += ["daylight_intervals", "scope", "classification"]
    assert collect_sorted(gaps_df, "source_key", *columns) == [
        *[
            ("A", make_timestamp(start), make_timestamp(end), *rest)
            for start, end, *rest in cases
        ],
        (
            "B",
            make_timestamp("02:00"),
            make_timestamp("02:15"),
            1.0,
            1.0,
            2,
            0,
            "plant_wide",
            gaps.NIGHT_ONLY,
        ),
    ]
    assert collect_sorted(gaps.gap_summary(gaps_df, with_fleet_total=True))[0] == (
        None,
        None,
        9,
        38,
        9,
    )


def make_steady_plant(plant_id, n_days=1, zero=(), absent=(), counter_runs=False):
    """Build rows for one 1000 kWp inverter producing 490 kW for 40 slots a day from 07:00."""
    generation, weather = [], []
    for n in range(96 * n_days):
        is_sunny = 28 <= n % 96 < 68
        output_factor = float(is_sunny and n not in zero)
        weather.append((MIDNIGHT + n * SLOT, plant_id, "s", 20.0, 25.0, 0.5 * is_sunny))
        if n not in absent:
            measurements = (
                500 * output_factor,
                490 * output_factor,
                0.0,
                100.0 + n * counter_runs,
            )
            generation.append((MIDNIGHT + n * SLOT, plant_id, "a", *measurements))
    return generation, weather


def make_fleet_from_plants(spark, *plants, **options):
    generation, weather = (
        [row for rows in table for row in rows] for table in zip(*plants)
    )
    return make_fleet(spark, generation, weather, **options)


def test_daily_kpis(spark):
    noon_slots = range(46, 50)
    fleet = make_fleet_from_plants(
        spark,
        make_steady_plant(0),
        make_steady_plant(1, zero=noon_slots),
        make_steady_plant(2, absent=noon_slots),
        make_steady_plant(3, absent=noon_slots, counter_runs=True),
        make_steady_plant(4, absent=range(1, 10)),
        make_steady_plant(5, absent=range(1, 11)),
    )
    assert collect_sorted(
        fleet.kpi_daily, "plant_id", "energy_kwh", "pr", "availability"
    ) == [
        pytest.approx(row)
        for row in [
            (0, 4900, 0.98, 1),
            (1, 4410, 0.882, 0.9),
            (2, 4410, 0.882, 0.9),
            (3, 4410, 0.882, 1),
            (4, 4900, 0.98, 1),
            (5, 4900, None, 1),
        ]
    ]
    assert collect_sorted(
        fleet.kpi_plant, "plant_id", "downtime_hours", "capacity_mwp", "efficiency"
    ) == [
        pytest.approx((plant_id, hours, 1, 0.98))
        for plant_id, hours in enumerate([0, 1, 1, 0, 0])
    ]


def test_full_day_outage_counts_as_energy_loss_but_not_inverter_unavailability(spark):
    fleet = make_fleet_from_plants(
        spark, make_steady_plant(1, n_days=3, absent=range(96, 192))
    )
    assert collect_sorted(fleet.kpi_inverter, "availability", "downtime_hours") == [
        (1.0, 0.0)
    ]
    assert collect_sorted(fleet.expected_inverter, "downtime_loss_mwh") == [
        pytest.approx((4.9,))
    ]
    assert collect_sorted(fleet.daily_availability, "day", "availability")[1] == (
        make_date(1),
        0.0,
    )


def test_hourly_slots_give_same_energy_and_performance_ratio(spark):
    hourly_tables = [
        [row for row in rows if row[0].minute == 0]
        for rows in make_steady_plant(1, absent=[48])
    ]
    fleet = make_fleet(
        spark, *hourly_tables, settings=Settings(grid=Grid(slot_minutes=60))
    )
    assert collect_sorted(
        fleet.kpi_inverter, "energy_total_kwh", "pr", "downtime_hours"
    ) == [pytest.approx((4410, 0.882, 1))]


def test_interval_categories(spark):
    cases = [
        # irradiation, module temperature, AC, expected kW, category, shortfall kWh
        (0.8, 50.0, 0.0, 705.6, "downtime", 176.4),
        (0.8, 50.0, 600.0, 705.6, "running", 26.4),
        (1100 / 980, 25.0, 990.0, 1100, "clipping", 27.5),
        (1100 / 980, 25.0, 979.0, 1100, "running", 30.25),
        (950 / 980, 25.0, 990.0, 950, "running", -10),
        (0.8, 50.0, None, 705.6, "running", None),
    ]
    rows = [
        (1, "a", MIDNIGHT + n * SLOT, *case[:3], None) for n, case in enumerate(cases)
    ]
    intervals_df = make_df(spark, HEALTHY_READINGS_SCHEMA, rows).withColumn(
        "from_gap", F.lit(False)
    )
    plant_schema = "plant_id bigint, capacity_kwp_per_inverter double, efficiency double, peak_kw double"
    result_df = losses.expected_power(
        intervals_df, make_df(spark, plant_schema, [(1, 1000.0, 0.98, 1000.0)])
    )
    actual_rows = collect_sorted(
        result_df, "date_time", "expected_kw", "category", "shortfall_kwh"
    )
    assert [row[1:] for row in actual_rows] == [
        pytest.approx(case[3:]) for case in cases
    ]


def test_sustained_periods_require_three_consecutive_low_performance_days(spark):
    missing, incomplete = "no row", "incomplete"
    histories = {
        "three": [0.8, 0.8, 0.8],
        "at the threshold": [0.8, 0.8, 0.9, 0.8],
        "missing day": [0.8, 0.8, missing, 0.8],
        "incomplete day": [0.8, 0.8, incomplete, 0.8],
        "twice": [0.8, None, 0.8, 0.8, 0.8, 0.8, 1.0, 0.8, 0.8, 0.8],
    }
    rows = [
        (
            1,
            source_key,
            make_date(n),
            0.8 if pi_running == incomplete else pi_running,
            pi_running != incomplete,
        )
        for source_key, history in histories.items()
        for n, pi_running in enumerate(history)
        if pi_running != missing
    ]
    schema = "plant_id bigint, source_key string, day date, pi_running double, complete boolean"
    periods_df = reports.report_sustained_periods(
        losses.flag_sustained_days(make_df(spark, schema, rows))
    )
    assert collect_sorted(periods_df) == [
        (1, "three", make_date(0), make_date(2), 3),
        (1, "twice", make_date(2), make_date(5), 4),
        (1, "twice", make_date(7), make_date(9), 3),
    ]


def test_regression_recovers_gamma_unless_temperature_is_constant(spark):
    points = [(1, 0.5, 25.0, 500.0), (1, 1.0, 50.0, 900.0), (1, 0.8, 35.0, 768.0)]
    points += [(2, 0.5, 31.7, 500.0), (2, 0.9, 31.7, 880.0), (3, 0.5, 25.0, 500.0)]
    rows = [(plant_id, "a", MIDNIGHT, *rest, None) for plant_id, *rest in points]
    assert collect_sorted(
        models.power_model_fit(make_df(spark, HEALTHY_READINGS_SCHEMA, rows))
    ) == [
        pytest.approx((1, 3, 1000, -4, -0.004)),
        (2, 2, None, None, None),
        (3, 1, None, None, None),
    ]


def test_holdout_days_are_scored_and_excluded_from_training(spark):
    train_rows = [(0.5, 25.0, 500.0, 1.0), (1.0, 50.0, 900.0, 1.0)]
    test_rows = [
        (0.2, 25.0, 100.0, 110.0),
        (0.2, 25.0, 200.0, 190.0),
        (0.2, 25.0, 300.0, 270.0),
    ]
    rows = [
        (1, "a", make_timestamp("12:00", n), *row)
        for n, split in enumerate([train_rows, test_rows])
        for row in split
    ]
    test_days_df = make_df(spark, "plant_id bigint, day date", [(1, make_date(1))])
    assert collect_sorted(
        models.model_validation(
            make_df(spark, HEALTHY_READINGS_SCHEMA, rows), test_days=test_days_df
        )
    ) == [
        pytest.approx(
            (1, "physics", 3, 50 / 3, 1 / 12, 10, 0.945, -0.004, 1, "2025-03-31")
        ),
        pytest.approx(
            (1, "regression", 3, 200 / 3, 1 / 3, 0, 0, -0.004, 1, "2025-03-31")
        ),
    ]


def test_holds_out_30_percent_of_days_regardless_of_row_order(spark):
    holdout_sizes = {34: 10, 30: 9, 14: 4, 10: 3, 3: 0}
    rows = [
        (n, "a", make_timestamp("12:00", day), 0.5, 30.0, 1.0, 1.0)
        for n in holdout_sizes
        for day in range(n)
    ]

    def get_test_days(readings_df, seed):
        split_df = models.holdout_days(readings_df, Settings(holdout_seed=seed))
        return collect_sorted(split_df.filter("is_test"), "plant_id", "day")

    test_days = get_test_days(make_df(spark, HEALTHY_READINGS_SCHEMA, rows), 42)
    assert {
        n: sum(plant_id == n for plant_id, _ in test_days) for n in holdout_sizes
    } == holdout_sizes
    assert (
        get_test_days(
            make_df(spark, HEALTHY_READINGS_SCHEMA, rows[::-1]).repartition(5), 42
        )
        == test_days
    )
    assert get_test_days(make_df(spark, HEALTHY_READINGS_SCHEMA, rows), 7) != test_days


def test_ranks_ignore_floating_point_error(spark):
    rows = [
        ("a", 0.9, 1.0),
        ("b", 0.9 + 1e-13, None),
        ("c", 0.8, 0.5),
        ("d", None, 1.0),
    ]
    schema = "plant_id bigint, source_key string, pr double, availability double"
    inverters_df = make_df(spark, schema, [(1, *row) for row in rows])
    ranked_df = kpis.rank_inverters(inverters_df, Settings(bottom_inverters=2))
    assert collect_sorted(
        ranked_df, "source_key", "pr_rank", "availability_rank", "is_bottom_5"
    ) == [
        ("a", 1, 1, True),
        ("b", 1, 4, False),
        ("c", 3, 3, True),
        ("d", 4, 1, False),
    ]


def test_audit_thresholds(spark):
    readings = [
        (make_timestamp("10:00"), 1.0, 1.0, 5.0),
        (make_timestamp("11:00"), 1.0, 2.0, 6.0),
        (make_timestamp("12:15"), 1.0, 3.0, 4.0),
        (make_timestamp("12:30"), 0.0, 0.0, 7.0),
        (make_timestamp("00:00", 1), 1.0, 10.0, 0.0),
    ]
    weather = [(40.0, 0.0), (40.0, 0.0), (40.0, 0.0), (40.0, 0.5), (41.0, 0.5)]
    audit_inputs = make_fleet(
        spark,
        [(ts, 1, "a", *values, 1.0) for ts, *values in readings],
        [
            (make_timestamp("11:30") + n * SLOT, 1, "s", 20.0, *values)
            for n, values in enumerate(weather)
        ],
    ).evidence
    assert collect_sorted(sensors.frozen_sensors(audit_inputs)) == [(1, 2, 0)]
    assert collect_sorted(power.acdc_ratio_distribution(audit_inputs)) == [
        (1, 4, 2.5, 1.15, 8.95, 1.0, 10.0)
    ]
    assert collect_sorted(power.zero_output_by_inverter(audit_inputs)) == [
        (1, "a", 1, 0.3)
    ]
    assert collect_sorted(coverage.longest_gaps(audit_inputs), "gap_seconds") == [
        (4500,),
        (41400,),
    ]
    assert collect_sorted(counters.daily_counter_drops(audit_inputs)) == [(1, 1, 1)]


def test_audits_use_configured_period(spark):
    fleet = make_fleet_from_plants(
        spark, make_steady_plant(1, n_days=2, absent=[5, 100])
    )
    audit_inputs = replace(
        fleet, settings=Settings(first_day=make_date(1), last_day=make_date(2))
    ).evidence
    assert collect_sorted(coverage.plant_missing_by_day(audit_inputs)) == [
        (1, make_date(1), 1),
        (1, make_date(2), 96),
    ]


def test_heatmap_grid_has_one_column_per_day(spark):
    schema = "plant_id bigint, source_key string, day date, pi_total double, complete boolean"
    rows = [(1, "good", make_date(0), 1.25, True), (1, "bad", make_date(0), 0.5, True)]
    rows += [(1, "bad", make_date(1), 0.0, False), (1, "bad", make_date(2), -0.5, True)]
    heatmap_df = charts.build_shortfall_heatmap(make_df(spark, schema, rows))
    assert collect_sorted(
        charts.pivot_heatmap(heatmap_df, Period(make_date(0), make_date(2)))
    ) == [
        (1, 1, "bad", 0.5, None, 1.0),
        (1, 2, "good", 0.0, None, None),
    ]


@pytest.mark.parametrize(
    ("first", "last", "stray"),
    [
        (
            make_timestamp("00:00"),
            make_timestamp("10:00", 1),
            make_timestamp("15:07", 1),
        ),
        (make_timestamp("15:00"), make_timestamp("23:45", 1), make_timestamp("09:53")),
    ],
)
def test_off_grid_boundary_reading_does_not_create_false_outage(
    spark, first, last, stray
):
    irradiation_by_ts = {
        MIDNIGHT + n * SLOT: 0.5 * (28 <= n % 96 < 68) for n in range(192)
    }
    ac_by_ts = {
        ts: 980 * irradiation
        for ts, irradiation in irradiation_by_ts.items()
        if first <= ts <= last
    }
    fleet = make_fleet(
        spark,
        [
            (ts, 1, "a", ac / 0.98, ac, 0.0, 100.0)
            for ts, ac in (ac_by_ts | {stray: 0.0}).items()
        ],
        [
            (ts, 1, "s", 20.0, 25.0, irradiation)
            for ts, irradiation in irradiation_by_ts.items()
        ],
    )
    assert collect_sorted(fleet.data_gaps, "classification") == [("unknown",)]
    assert fleet.expected_power.filter("from_gap").isEmpty()
    assert collect_sorted(fleet.kpi_inverter, "availability", "downtime_hours") == [
        (1.0, 0.0)
    ]
    assert collect_sorted(
        reports.report_plant_losses(fleet.expected_inverter), "total_loss_mwh"
    ) == [(0.0,)]
