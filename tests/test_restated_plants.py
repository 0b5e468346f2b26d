"""Late readings restate only the affected plants and produce the same result as a full rebuild."""

from dataclasses import replace

import pytest

from sunledger import Fleet, Warehouse
from sunledger.functions.changes import build_restatement_batch
from sunledger.plans.stages import STAGES
from sunledger.queries.definitions import definition
from sunledger.schemas import INPUT_SCHEMAS
from tests.awkward_fleet import (
    NO_INVERTERS,
    ONE_DAY,
    START,
    STEADY_TEMPERATURE,
    build_edge_case_tables,
    write_tables,
)
from tests.frames import SLOT, make_df, collect_sorted

VERSION = "unchanged weather"
READING_IN_GAP = (
    START + 141 * SLOT,
    STEADY_TEMPERATURE,
    "patchy",
    990.0,
    960.0,
    1.0,
    9000.0,
)
# This plant has only one day of data, so the fleet's period cannot be inferred from it alone.
CORRECTED_READING = (START + 240 * SLOT, ONE_DAY, "a", 0.0, 0.0, 1.0, 2.0)
NEW_PLANT_READING = (START + 48 * SLOT, NO_INVERTERS, "first", 900.0, 870.0, 1.0, 2.0)
LATE_READINGS = [READING_IN_GAP, CORRECTED_READING, NEW_PLANT_READING]


def make_feed_df(spark, reading):
    return make_df(spark, INPUT_SCHEMAS["generation_feed"], [(1, START, *reading)])


@pytest.fixture(scope="module")
def fleet(spark, awkward_dir):
    return Fleet.from_folder(spark, awkward_dir)


@pytest.fixture(scope="module")
def merged_dir(tmp_path_factory):
    tables = build_edge_case_tables()
    data_dir = tmp_path_factory.mktemp("merged")
    rows_by_key = {row[:3]: row for row in tables["generation"] + LATE_READINGS}
    write_tables(data_dir, tables | {"generation": list(rows_by_key.values())})
    return str(data_dir)


def test_restatement_can_delete_and_repopulate_plant_rows(any_spark, tmp_path):
    warehouse = Warehouse.open(any_spark, str(tmp_path))
    schema = "gap string, plant_id bigint"
    table = warehouse.table("gaps")

    def restate_and_collect(plant_ids, rows):
        plants_df = make_df(
            any_spark, "plant_id bigint", [(plant_id,) for plant_id in plant_ids]
        )
        table.append(
            build_restatement_batch(make_df(any_spark, schema, rows), plants_df)
        )
        return collect_sorted(warehouse.read("gaps"))

    table.replace(make_df(any_spark, schema, [("a", 1), ("b", 1), ("c", 2), ("d", 3)]))
    assert restate_and_collect([1, 2], [("e", 2)]) == [("d", 3), ("e", 2)]
    assert restate_and_collect([1], [(None, 1)]) == [(None, 1), ("d", 3), ("e", 2)]
    warehouse.consolidate("gaps")
    assert collect_sorted(warehouse.read("gaps")) == [(None, 1), ("d", 3), ("e", 2)]
    assert restate_and_collect([3], []) == [(None, 1), ("e", 2)]
