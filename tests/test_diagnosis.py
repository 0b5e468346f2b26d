"""Tests that root cause diagnosis identifies faults injected into a simulated fleet."""

import math
import random

import pytest

from sunledger.operators.diagnosis import diagnose_root_causes
from tests.frames import MIDNIGHT, SLOT, make_fleet

HEALTH_PROFILES = {
    "fine": lambda day, hour: 1.0,
    "dead": lambda day, hour: 0.0,
    "tripping": lambda day, hour: 0.0 if day % 4 == 1 and 10 <= hour < 13 else 1.0,
    "east": lambda day, hour: 0.55 if hour < 10 else 1.0,
    "west": lambda day, hour: 0.55 if hour >= 14 else 1.0,
    "dusty": lambda day, hour: 1 - 0.012 * day,
    "string": lambda day, hour: 0.7 if 5 <= day < 10 else 1.0,
    "small": lambda day, hour: 0.8,
    "dying": lambda day, hour: float(day < 3),
    "gone": lambda day, hour: 1.0 if day < 5 else None,
    "unlinked": lambda day, hour: None if 5 <= day < 8 else 1.0,
    "east string": lambda day, hour: (0.6 if hour < 10 else 1.0)
    * (0.6 if day >= 7 else 1.0),
}
MIXED, BLACKOUT, BAD_SENSOR, STUCK_SENSOR, ABSURD_SENSOR, UNDERSIZED, NO_SENSOR = range(
    7
)
HEALTHY_INVERTERS = [f"fine#{n}" for n in range(8)]
DARK_SENSOR, PAIR, DUSTY, DRIFTING_SENSOR, CUT_OFF = range(7, 12)
INVERTERS_BY_PLANT = {
    MIXED: [*HEALTHY_INVERTERS, *HEALTH_PROFILES],
    STUCK_SENSOR: HEALTHY_INVERTERS[:1],
    NO_SENSOR: ["fine#0", "gone"],
    PAIR: ["dead", "tripping"],
    DUSTY: [f"dusty#{n}" for n in range(4)],
}


def simulate_telemetry():
    rng = random.Random(0)
    generation, weather = [], []
    for plant in range(12):
        labels = INVERTERS_BY_PLANT.get(plant, HEALTHY_INVERTERS[:4])
        for slot in range(14 * 96):
            timestamp = MIDNIGHT + slot * SLOT
            day = slot // 96
            hour = slot % 96 / 4
            irradiation = max(0.0, math.sin(math.pi * (hour - 6) / 12)) * rng.uniform(
                0.8, 1
            )
            measured_irradiation = irradiation * (
                1.25 if plant == BAD_SENSOR and 3 <= day < 7 else 1
            )
            if plant == STUCK_SENSOR and day in (2, 9) and 12 <= hour < 18:
                measured_irradiation = 0.95
            if plant == DARK_SENSOR and day >= 7:
                measured_irradiation = 0.0
            if plant == DRIFTING_SENSOR:
                measured_irradiation *= 1 + 0.01 * day
            temperature = -99.9 if plant == ABSURD_SENSOR and day == 5 else 25.0
            if plant != NO_SENSOR:
                weather.append(
                    (timestamp, plant, "s", 20.0, temperature, measured_irradiation)
                )
            grid_is_up = not (
                plant == BLACKOUT and day == 6 or plant == CUT_OFF and day >= 10
            )
            for label in labels:
                health = HEALTH_PROFILES[label.partition("#")[0]](day, hour)
                if health is None:
                    continue
                dc = 1000 * irradiation * health * grid_is_up * rng.uniform(0.98, 1.02)
                ac = min(0.97 * dc, 700 if plant == UNDERSIZED else math.inf)
                generation.append(
                    (timestamp, plant, label, dc, float(ac), 0.0, 1.0 + slot)
                )
    return generation, weather


@pytest.fixture(scope="module")
def verdicts(spark):
    fleet = make_fleet(spark, *simulate_telemetry())
    tables = fleet.expected_power, fleet.generation, fleet.weather, fleet.gap_events
    rows = diagnose_root_causes(*tables, fleet.plant_constants).collect()
    return {(row.plant_id, row.source_key): row for row in rows}


@pytest.mark.parametrize(
    ("plant", "label", "cause", "evidence"),
    [
        (MIXED, "dead", "dead_inverter", "no output"),
        (MIXED, "tripping", "trips", "12.0 sunny hours"),
        (MIXED, "east", "shade", "morning output is usually 45%"),
        (MIXED, "west", "shade", "evening output is usually 45%"),
        (MIXED, "dusty", "soiling", "1.2 points a day"),
        (
            MIXED,
            "string",
            "failed_strings",
            "30 points below its best level on 5 day(s)",
        ),
        (MIXED, "small", "weak_array", "% of the standard"),
        (BLACKOUT, "fine#0", "grid_outage", "along with its plant"),
        (BAD_SENSOR, "fine#0", "sensor_fault", "shifted together on 4 day(s)"),
        (STUCK_SENSOR, "fine#0", "sensor_fault", "impossible weather on 2 day(s)"),
        (ABSURD_SENSOR, "fine#0", "sensor_fault", "impossible weather on 1 day(s)"),
        (UNDERSIZED, "fine#0", "clipping", "highest output"),
        (MIXED, "dying", "dead_inverter", "after 2025-04-01"),
        (MIXED, "gone", "silence", "silent for 114.8 daylight hours"),
        (NO_SENSOR, "gone", "silence", "silent for 114.8 daylight hours"),
        (MIXED, "unlinked", "lost_link", "72.0 hours while its counter rose"),
        (
            DARK_SENSOR,
            "fine#0",
            "sensor_fault",
            "no sun measured during production on 7 day(s)",
        ),
        (PAIR, "tripping", "trips", "12.0 sunny hours"),
        (PAIR, "dead", "dead_inverter", "nor at any other time"),
        (CUT_OFF, "fine#0", "grid_outage", "along with its plant"),
        *[
            (DUSTY, label, "soiling", "in its whole plant")
            for label in INVERTERS_BY_PLANT[DUSTY]
        ],
        (DRIFTING_SENSOR, "fine#0", "soiling", "sensor drift would look alike"),
    ],
)
def test_injected_fault_is_diagnosed_with_evidence(
    verdicts, plant, label, cause, evidence
):
    diagnosis = verdicts[plant, label]
    assert (diagnosis.likely_cause, diagnosis.other_causes) == (cause, "")
    assert evidence in diagnosis.evidence


def test_distinguishes_two_faults_on_same_inverter(verdicts):
    diagnosis = verdicts[MIXED, "east string"]
    assert (diagnosis.likely_cause, diagnosis.other_causes) == (
        "failed_strings",
        "shade",
    )
    assert diagnosis.share_of_expected == pytest.approx(0.2, abs=0.01)


def test_healthy_inverters_have_no_significant_loss(verdicts):
    assert {verdicts[MIXED, label].likely_cause for label in HEALTHY_INVERTERS} == {
        "no_significant_loss"
    }


def test_inverters_without_weather_are_reported_as_not_assessable(verdicts):
    assert verdicts[NO_SENSOR, "fine#0"].likely_cause == "not_assessable"
