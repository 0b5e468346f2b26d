"""Test each report's rounding, ties and nulls on synthetic data with hand-calculated results."""

import pytest

from sunledger import Settings
from sunledger.operators import kpis, reports
from tests.frames import make_timestamp, make_df, collect_sorted


def test_plant_comparison(spark):
    schema = (
        "plant_id bigint, capacity_mwp double, energy_total_mwh double, pr double, "
        "availability double, downtime_hours double"
    )
    plants = make_df(spark, schema, [(1, 1.25, 10.5, 0.8125, None, 2.5)])
    assert collect_sorted(reports.report_plant_comparison(plants)) == [
        (1, 1.3, 11.0, 81.3, None, 3.0)
    ]


@pytest.fixture
def inverters(spark):
    schema = "plant_id bigint, source_key string, pr double, availability double, downtime_hours double"
    rows = [
        (1, "a", 0.9001, 1.0, 0.0),
        (1, "b", 0.9002, 1.0, 0.25),
        (1, "c", 0.6, None, 0.0),
        (1, "d", None, 0.5, 7.0),
        (2, "a", 0.5, 0.9995, 0.75),
    ]
    return kpis.rank_inverters(make_df(spark, schema, rows))


def test_inverters_are_ranked_before_rounding(inverters):
    assert collect_sorted(reports.inverter_ranking(inverters)) == [
        (1, "a", 90.0, 2, 100.0, 1),
        (1, "b", 90.0, 1, 100.0, 1),
        (1, "c", 60.0, 3, None, 4),
        (1, "d", None, 4, 50.0, 3),
        (2, "a", 50.0, 1, 100.0, 1),
    ]


def test_bottom_inverters_excludes_null_pr(inverters):
    assert collect_sorted(
        reports.bottom_inverters(inverters, Settings(bottom_inverters=2))
    ) == [
        (1, 1, "c", 60.0, None, 0.0),
        (1, 2, "a", 90.0, 100.0, 0.0),
        (2, 1, "a", 50.0, 100.0, 0.8),
    ]


def test_pr_vs_plant_average(inverters):
    assert collect_sorted(reports.pr_vs_plant_average(inverters)) == [
        (1, "a", 90.0, 80.0, 10.0),
        (1, "b", 90.0, 80.0, 10.0),
        (1, "c", 60.0, 80.0, -20.0),
        (1, "d", None, 80.0, None),
        (2, "a", 50.0, 50.0, 0.0),
    ]


def test_model_accuracy(spark):
    schema = (
        "plant_id bigint, model string, n_test bigint, mae_kw double, nmae double, bias_kw double, "
        "r2 double, gamma_estimate double, n_test_days bigint, test_days string"
    )
    metrics = (
        1,
        "regression",
        9,
        2.25,
        0.0625,
        -0.25,
        -0.0625,
        -0.00375,
        1,
        "2025-03-31",
    )
    expected = (1, "regression", 9, 2.3, 6.3, -0.3, -0.063, -0.0038, 1, "2025-03-31")
    assert collect_sorted(
        reports.model_accuracy(make_df(spark, schema, [metrics]))
    ) == [expected]


def test_category_share(spark):
    rows = [(1, "running"), (1, "running"), (1, "downtime"), (2, "clipping")]
    shares = reports.report_category_share(
        make_df(spark, "plant_id bigint, category string", rows)
    )
    assert collect_sorted(shares) == [
        (1, "downtime", 1, 33.33),
        (1, "running", 2, 66.67),
        (2, "clipping", 1, 100.0),
    ]


@pytest.fixture
def losses(spark):
    schema = (
        "plant_id bigint, source_key string, expected_mwh double, actual_mwh double, "
        "downtime_loss_mwh double, clipping_loss_mwh double, underperformance_mwh double, "
        "total_loss_mwh double, median_pi_running double, sustained_days bigint"
    )
    rows = [
        (1, "a", 10.0, 8.5, 1.0, 0.125, 0.125, 1.25, 0.8125, 3),
        (1, "b", 10.0, 8.5, 1.25, 0.0, 0.0, 1.25, None, 0),
        (1, "c", 10.5, 9.5, 1.26, 0.0, 0.0, 1.26, 1.0, 0),
        (2, "a", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None, 0),
    ]
    return make_df(spark, schema, rows)


def test_losses_by_plant(losses):
    assert collect_sorted(reports.report_plant_losses(losses)) == [
        (1, 31.0, 27.0, 3.5, 0.1, 0.1, 3.8, 12.3),
        (2, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None),
    ]


def test_losses_by_inverter(losses):
    assert collect_sorted(reports.report_inverter_loss_ranking(losses)) == [
        (1, 1, "c", 1.3, 1.3, 0.0, 1.0, 0),
        (1, 2, "a", 1.3, 1.0, 0.1, 0.813, 3),
        (1, 2, "b", 1.3, 1.3, 0.0, None, 0),
        (2, 1, "a", 0.0, 0.0, 0.0, None, 0),
    ]
    assert collect_sorted(reports.report_top_loss_inverters(losses, 2)) == [
        (1, 1, "c", 10.5, 9.5, 1.26, 0.0, 0.0, 1.26, 1.0, 0),
        (2, 1, "a", 10.0, 8.5, 1.0, 0.13, 0.13, 1.25, 0.81, 3),
    ]
    assert collect_sorted(reports.report_sustained_inverters(losses)) == [
        (1, "a", 3, 0.813)
    ]


def test_unflagged_or_missing_day_ends_sustained_period(spark):
    days = [make_timestamp("00:00", n).date() for n in range(12)]
    schema = "plant_id bigint, source_key string, day date, sustained_underperformance boolean"
    rows = [(1, "a", day, n != 3) for n, day in enumerate(days) if n != 8]
    assert collect_sorted(
        reports.report_sustained_periods(make_df(spark, schema, rows))
    ) == [
        (1, "a", days[0], days[2], 3),
        (1, "a", days[4], days[7], 4),
        (1, "a", days[9], days[11], 3),
    ]
