"""Tests for migrating legacy tables into a warehouse that enforces constraints."""

import json
import math
from datetime import datetime

import pytest

from millwright.plans import migration
from millwright.plans.migration import migrate, get_migration_outcomes
from millwright.warehouse.schema import DIM_EQUIPMENT, MERGED_KEYS, QUARANTINE
from millwright.warehouse.store import Warehouse
from tests.building import make_input_df
from tests.comparing import collect_sorted_rows

TIME_KEY = 2020010100
BASE_FACT_ROW = {
    "equipment_key": 2,
    "time_key": TIME_KEY,
    "source_system": "Pump",
    "label_binary": 0,
    "rpm": math.nan,
}
REGISTRY_ROWS = [
    {"equipment_key": 1, "pump_id": "7", "source_system": "pump"},
    {"equipment_key": 2, "pump_id": "7", "source_system": "Pump"},
    {"equipment_key": 3, "pump_id": "7", "source_system": "Pump"},
    {"equipment_key": 4, "source_system": "Pump"},
    {"equipment_key": 5, "source_system": "Pump"},
]
HISTORY_ROWS = [
    *[BASE_FACT_ROW | {"measurement_id": 1, "equipment_key": 3}] * 2,
    *[
        BASE_FACT_ROW | {"measurement_id": 2, "label_binary": label}
        for label in (0, 0, 1)
    ],
    BASE_FACT_ROW
    | {
        "measurement_id": 3,
        "label_binary": None,
        "ingested_at": datetime(2020, 3, 8, 2, 30, 0, 123456),
    },
    BASE_FACT_ROW | {"measurement_id": 4, "failure_type": "x" * 21},
    BASE_FACT_ROW | {"measurement_id": 5, "equipment_key": 1},
    BASE_FACT_ROW | {"measurement_id": 6, "time_key": 2021022900},
    BASE_FACT_ROW | {"measurement_id": 7, "equipment_key": 5},
]


def test_migration_assigns_each_fact_its_first_matching_outcome_once_after_retry(
    spark, monkeypatch
):
    warehouse = Warehouse.temporary(spark)
    tables = make_input_df(spark, "equipment_registry", REGISTRY_ROWS), make_input_df(
        spark, "sensor_history", HISTORY_ROWS
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="2 are stored and 0 quarantined"
    ):
        patch.setattr(migration, "quarantine_rows", lambda *args: 0)
        migrate(warehouse, *tables)
    migrate(warehouse, *tables)

    assert collect_sorted_rows(get_migration_outcomes(warehouse)) == [
        (1, 3, TIME_KEY, "migrated", 2),
        (1, 3, TIME_KEY, "replay", None),
        (2, 2, TIME_KEY, "clash", None),
        (2, 2, TIME_KEY, "clash", None),
        (2, 2, TIME_KEY, "replay", None),
        (3, 2, TIME_KEY, "missing_value", None),
        (4, 2, TIME_KEY, "too_long", None),
        (5, 1, TIME_KEY, "unknown_equipment", None),
        (6, 2, 2021022900, "unknown_hour", None),
        (7, 5, TIME_KEY, "migrated", 5),
    ]
    assert collect_sorted_rows(warehouse.read(MERGED_KEYS)) == [
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 5),
    ]
    assert collect_sorted_rows(warehouse.read(DIM_EQUIPMENT), "equipment_key") == [
        (2,),
        (4,),
        (5,),
    ]
    records_by_reason = dict(
        collect_sorted_rows(warehouse.read(QUARANTINE), "reason", "record")
    )
    assert json.loads(records_by_reason["not_allowed"])["equipment_key"] == 1
    assert list(json.loads(records_by_reason["missing_value"])) == tables[1].columns
    assert (
        json.loads(records_by_reason["missing_value"])["ingested_at"]
        == "2020-03-08T02:30:00.123456"
    )
