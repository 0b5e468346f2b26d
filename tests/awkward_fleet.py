"""A small synthetic test fleet in which each plant covers different edge cases."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from sunledger.schemas import INPUT_SCHEMAS
from tests.frames import SLOT, make_arrow_table

START = datetime(2025, 3, 27)
N_SLOTS = 8 * 96

BUSY_PLANT = 2**40
NO_WEATHER = 2
NO_INVERTERS = 3
NO_TEMPERATURE = 4
STEADY_TEMPERATURE = 5
NEVER_ON_GRID = 6
ALWAYS_DULL = -7
ONE_DAY = 8
TWINS = 9

INVERTERS_BY_PLANT = {
    BUSY_PLANT: ["a", "A", "Ä", "dead", "weak", "patchy", "late", "retired", ' b,"c" '],
    NO_WEATHER: ["a", "patchy"],
    NO_TEMPERATURE: ["a", "b"],
    STEADY_TEMPERATURE: ["patchy"],
    NEVER_ON_GRID: ["a"],
    ALWAYS_DULL: ["a"],
    ONE_DAY: ["a", "b", "c"],
    TWINS: ["twin 1", "twin 2", "twin 3", "twin 4", "twin 5", "twin 6", "weak"],
}
# Missing slots for "patchy". Its yield counter stops in outages but advances in connection gaps.
OUTAGES = [range(136, 150), range(285, 390)]
CONNECTION_GAPS = [
    range(0, 3),
    range(40, 44),
    range(500, 610),
    range(N_SLOTS - 30, N_SLOTS),
]
PLANT_WIDE_GAP = range(146, 154)


def _simulate_irradiation(plant_id: int, slot: int) -> float:
    elevation_factor = (
        math.sin(math.pi * (slot % 96 - 24) / 50) if 24 < slot % 96 < 74 else 0.0
    )
    cloud_factor = 0.7 + 0.3 * random.Random(slot).random()
    return elevation_factor * cloud_factor * (0.3 if plant_id == ALWAYS_DULL else 1.0)


def _simulate_temperature(plant_id: int, slot: int) -> float:
    return (
        30.0
        if plant_id == STEADY_TEMPERATURE
        else 12 + slot // 96 + 30 * _simulate_irradiation(plant_id, slot)
    )


def _is_reporting(plant_id: int, source_key: str, slot: int) -> bool:
    return not (
        (plant_id == ONE_DAY and slot // 96 != 2)
        or (plant_id == BUSY_PLANT and slot in PLANT_WIDE_GAP)
        or (
            source_key == "patchy"
            and any(slot in gap for gap in OUTAGES + CONNECTION_GAPS)
        )
        or (source_key == "late" and slot < 230)
        or (source_key == "retired" and slot > 60)
    )


def _corrupt_values(values: list, rng: random.Random) -> list:
    return [
        rng.choice([None, 0.0, -1.5]) if rng.random() < 0.02 else value
        for value in values
    ]


def _generate_inverter_rows(plant_id: int, source_key: str):
    rng = random.Random(f"{plant_id} {source_key.split()[0]}")
    total_yield, daily_yield = 5000.0, 0.0
    for slot in range(N_SLOTS):
        is_down = source_key == "dead" or (
            source_key == "patchy"
            and any(gap.start <= slot <= gap.stop for gap in OUTAGES)
        )
        health_factor = (
            0.0 if is_down else 0.7 if source_key == "weak" and slot // 96 != 3 else 1.0
        )
        thermal_factor = 1 - 0.004 * (_simulate_temperature(plant_id, slot) - 25)
        dc = (
            1000
            * _simulate_irradiation(plant_id, slot)
            * thermal_factor
            * health_factor
            * rng.uniform(0.98, 1.02)
        )
        ac = min(0.97 * dc, 800.0)
        total_yield = total_yield + ac / 4
        daily_yield = daily_yield * (slot % 96 > 0) + ac / 4
        values = _corrupt_values(
            [dc * (10 if plant_id == BUSY_PLANT else 1), ac, daily_yield, total_yield],
            rng,
        )
        timestamp = START + slot * SLOT
        if _is_reporting(plant_id, source_key, slot) and plant_id != NEVER_ON_GRID:
            yield timestamp, plant_id, source_key, *values
        if rng.random() < 0.01 or (
            source_key == "patchy" and slot in (41, 74, 140, N_SLOTS - 1)
        ):
            delay = rng.choice(
                [timedelta(microseconds=1), timedelta(seconds=30), SLOT / 2]
            )
            yield timestamp + delay, plant_id, source_key, *values


def _generate_weather_rows(plant_id: int):
    rng = random.Random(plant_id)
    for slot in range(-50, N_SLOTS + 50):
        temperature = (
            None
            if plant_id == NO_TEMPERATURE
            else _simulate_temperature(plant_id, slot)
        )
        (irradiation,) = _corrupt_values(
            [0.4 if 430 <= slot < 436 else _simulate_irradiation(plant_id, slot)], rng
        )
        if plant_id == TWINS and slot // 96 == 7:
            irradiation = None
        sensor = "old" if slot < 300 else "new"
        if rng.random() < 0.98:
            yield START + slot * SLOT, plant_id, sensor, 15.0, temperature, irradiation
        if rng.random() < 0.02:
            yield START + (
                slot + 0.5
            ) * SLOT, plant_id, sensor, None, temperature, irradiation


def _generate_feed_rows(generation: list[tuple]):
    rng = random.Random(1)
    resent_rows = rng.sample(generation, 20)
    late_times = [
        START + slot * SLOT for slot in (0, 1, 2, 40, 41, 42.5, 300, N_SLOTS + 40)
    ]
    readings = [
        *resent_rows,
        *[(*row[:3], 1.0, None, math.nan, 2.0) for row in resent_rows[:8]],
        *[
            (t, BUSY_PLANT, "patchy", 9.0, rng.choice([8.0, math.nan, None]), 1.0, 2.0)
            for t in late_times
        ],
        *[
            (START, 99, "\U0001f31e" * 15, 1.0, float(version), 1.0, 1.0)
            for version in range(40)
        ],
        (None, None, None, 1.0, 1.0, 1.0, 1.0),
        (None, BUSY_PLANT, "x" * 16, 1.0, math.nan, 1.0, 1.0),
        (START, BUSY_PLANT, "x" * 2000, 1.0, 1.0, 1.0, 1.0),
    ]
    for message_id, reading in enumerate(readings):
        received_at = START + timedelta(days=9 + rng.randrange(3))
        yield from [(message_id, received_at, *reading)] * rng.choice([1, 1, 3])


def build_edge_case_tables() -> dict[str, list[tuple]]:
    inverters = [
        (plant_id, key)
        for plant_id, source_keys in INVERTERS_BY_PLANT.items()
        for key in source_keys
    ]
    generation = [
        row for inverter in inverters for row in _generate_inverter_rows(*inverter)
    ]
    weather_plant_ids = sorted({*INVERTERS_BY_PLANT, NO_INVERTERS} - {NO_WEATHER})
    price_hours = [*range(34, 60), *range(130, 150)]
    return {
        "generation": generation,
        "weather": [
            row
            for plant_id in weather_plant_ids
            for row in _generate_weather_rows(plant_id)
        ],
        "dc_scale_factors": [
            (BUSY_PLANT, 10.0),
            (TWINS, 1.0),
            (ONE_DAY, 10.0),
            (404, 1000.0),
        ],
        "generation_feed": list(_generate_feed_rows(generation)),
        "power_prices": [
            (
                START + timedelta(hours=hour),
                None if hour % 7 == 0 else hour % 11 * 10.0 - 20,
            )
            for hour in price_hours
        ],
        "source_files": [],
        "source_lines": [],
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    for name, schema in INPUT_SCHEMAS.items():
        rows = tables.get(name, [])
        shuffled = random.Random(0).sample(rows, len(rows))
        pq.write_table(make_arrow_table(schema, shuffled), folder / f"{name}.parquet")


def write_edge_case_fleet(folder: Path) -> None:
    write_tables(folder, build_edge_case_tables())
