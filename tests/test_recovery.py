"""Test energy recovery from the lifetime counter against hand-calculated cases."""

import pytest

from sunledger.operators.recovery import recover_unreported_energy
from tests.frames import make_timestamp, make_fleet, collect_sorted

# Per plant: timestamps of the two 40 kW readings around a gap, and the counter delta between them.
GAPS = {
    1: (make_timestamp("10:00"), make_timestamp("11:00"), 34.0),
    2: (make_timestamp("10:00"), make_timestamp("11:00"), 1000.0),
    3: (make_timestamp("10:00"), make_timestamp("11:00"), 4.0),
    4: (make_timestamp("10:00"), make_timestamp("11:00"), 0.0),
    5: (make_timestamp("10:00"), make_timestamp("11:00"), 34.0),
    6: (make_timestamp("18:00"), make_timestamp("06:15", 1), 70.0),
    7: (make_timestamp("18:00"), make_timestamp("06:15", 1), 70.0),
}


def test_counter_delta_is_clamped_and_allocated_across_gap_days(any_spark):
    readings = [
        (timestamp, plant, "a", 0.0, 40.0, 0.0, counter)
        for plant, (before, after, delta) in GAPS.items()
        for timestamp, counter in [(before, 100.0), (after, 100.0 + delta)]
    ]
    readings += [(make_timestamp("10:20"), 5, "a", 0.0, 8.0, 0.0, 110.0)]
    readings += [(make_timestamp("10:50"), 5, "a", 0.0, None, 0.0, 120.0)]
    irradiation = {
        make_timestamp("18:15"): 0.25,
        make_timestamp("18:30"): -1.0,
        make_timestamp("05:45", 1): None,
        make_timestamp("06:00", 1): 0.75,
    }
    fleet = make_fleet(
        any_spark, readings, [(t, 7, "s", 9.0, 9.0, g) for t, g in irradiation.items()]
    )

    daily_energy = recover_unreported_energy(
        fleet.generation, fleet.weather, fleet.period
    )
    actual = [(row[0], *row[3:6]) for row in collect_sorted(daily_energy)]
    assert actual == [
        pytest.approx(row)
        for row in [
            (1, 20, 3, 24),  # counter delta minus the next reading's 10 kWh
            (2, 20, 3, 30),  # capped at 40 kW for 45 minutes
            (3, 20, 3, 0),  # never negative
            (4, 20, 0, 0),  # an outage, not lost data
            (5, 22, 3, 18),  # one off-grid reading inside the gap, and one that ends it
            (6, 10, 23, 40),  # no weather data: weighted by daylight slots (2 of 3)
            (6, 10, 25, 20),
            (7, 10, 23, 15),  # weighted by irradiation (25%)
            (7, 10, 25, 45),
        ]
    ]
