"""Tests for the warehouse lifecycle: creation, loading, reruns, restarts, consolidation and reset."""

import json
from datetime import datetime, timedelta

import pytest

from millwright.plans.consolidation import append_to_history
from millwright.plans.dimensions import create_warehouse, register_equipment
from millwright.quality.constraints import count_violations
from millwright.sources.inputs import create_local_dataframe
from millwright.sources.schemas import MACHINE_MEASURES
from millwright.warehouse import schema
from millwright.warehouse.calendar import HourRange, add_hours
from millwright.warehouse.star import adopt, import_history
from millwright.warehouse.store import Warehouse
from tests.building import make_input_df, write_tables
from tests.comparing import collect_sorted_rows

BASE_CYCLE_ROW = {
    "udi": 1,
    "product_type": "M ",
    "machine_failure": 1,
    "osf": 1,
    **dict.fromkeys(MACHINE_MEASURES, 300),
}
FEEDS = {
    "machine_cycles": [
        {**BASE_CYCLE_ROW, "line_no": 1, "machine_failure": None},
        {**BASE_CYCLE_ROW, "line_no": 2, "product_type": "LM"},
        {**BASE_CYCLE_ROW, "line_no": 3},
    ],
    "truck_readouts": [
        {
            "line_no": 1,
            "data_split": "train",
            "vehicle_id": 9,
            "time_step": 2.5,
            "s459_8": " 4 ",
        },
        {
            "line_no": 2,
            "data_split": "train",
            "vehicle_id": 8,
            "time_step": 1.0,
            "s459_8": "NA",
        },
    ],
    "compressor_readings": [
        {
            "reading_no": 1,
            "compressor_id": "COMP_001",
            "read_at": "2019-12-31 23:59:59",
        },
        {
            "reading_no": 2,
            "compressor_id": "COMP_001",
            "read_at": "2020-01-01 00:00:00",
        },
        {"reading_no": 3, "compressor_id": "COMP_001", "read_at": None},
    ],
    "pump_readings": [
        {"line_no": n, "pump_id": pump_id, "maintenance_flag": 1}
        for n, pump_id in enumerate([2, 4, None, 3])
    ],
}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "input", **FEEDS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        str(tmp_path / "plant's warehouse"),
        tmp_path.name,
        load_time=datetime(2027, 1, 2),
    )


def reopen_with_empty_catalog(warehouse, tmp_path):
    """Reopen the warehouse in a new namespace to simulate a new process with an empty catalog."""
    return Warehouse(
        warehouse.spark, str(tmp_path / "plant's warehouse"), f"{tmp_path.name}_again"
    )


def sql(warehouse, query):
    return collect_sorted_rows(
        warehouse.spark.sql(query.format(warehouse.namespace.name))
    )


def test_create_warehouse_is_idempotent(spark, data_dir, warehouse, tmp_path):
    first_run_rows = collect_sorted_rows(create_warehouse(spark, data_dir, warehouse))
    reopened = reopen_with_empty_catalog(warehouse, tmp_path)
    assert (
        collect_sorted_rows(create_warehouse(spark, data_dir, reopened))
        == first_run_rows
    )
    assert sql(
        reopened, "SELECT count(DISTINCT time_key) FROM {}.dim_time WHERE year = 2024"
    ) == [(8784,)]
    seed_rows = sql(
        reopened,
        "SELECT equipment_key, machine_id, compressor_id, created_at FROM {}.dim_equipment",
    )
    assert seed_rows == [
        (1, "M001", None, datetime(2027, 1, 2)),
        (2, None, "COMP_001", datetime(2027, 1, 2)),
    ]


def test_namespace_cannot_be_reused_for_another_location(spark, warehouse, tmp_path):
    warehouse.create(schema.FACT_PUMP)
    Warehouse(spark, str(tmp_path / "plant's warehouse"), warehouse.namespace.name)
    with pytest.raises(ValueError, match="another location"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.namespace.name)


def test_add_hours_inserts_only_missing_hours(warehouse):
    inserted_counts = [
        add_hours(warehouse, HourRange(*bounds))
        for bounds in [(10, 20), (30, 40), (15, 35), (12, 38)]
    ]
    assert inserted_counts == [10, 10, 10, 0]
    assert collect_sorted_rows(
        warehouse.read(schema.DIM_TIME).groupBy("range_no").count()
    ) == [(1, 10), (2, 10), (3, 10)]


@pytest.mark.parametrize(("rows", "hours"), [(0, 0), (1, 1), (60, 1), (61, 2)])
def test_synthetic_minute_timestamps_span_one_hour_per_sixty_rows(rows, hours):
    hour_range = HourRange.of_invented_clock(rows, timedelta(minutes=1))
    assert hour_range.stop - hour_range.start == hours


def test_append_defaults_omitted_columns_and_preserves_explicit_nulls(spark, warehouse):
    warehouse.append(
        schema.FACT_COMPRESSOR,
        create_local_dataframe(spark, [(1,)], "measurement_id bigint"),
        "omitted",
    )
    explicit_null_df = create_local_dataframe(
        spark, [(None, 2)], "label_status string, measurement_id bigint"
    )
    warehouse.append(schema.FACT_COMPRESSOR, explicit_null_df, "given")
    stored_rows = collect_sorted_rows(
        warehouse.read(schema.FACT_COMPRESSOR), "measurement_id", "label_status"
    )
    assert stored_rows == [(1, "unknown"), (2, None)]


def test_register_equipment_is_idempotent(spark, data_dir, warehouse):
    first_run_rows = collect_sorted_rows(
        register_equipment(spark, data_dir, warehouse).drop("is_new")
    )
    second_run_df = register_equipment(spark, data_dir, warehouse)
    assert (
        collect_sorted_rows(second_run_df.where("NOT is_new").drop("is_new"))
        == first_run_rows
    )


def test_registry_import_fails_after_surrogate_keys_are_assigned(spark, warehouse):
    warehouse.append(schema.DIM_EQUIPMENT, spark.range(1).toDF("equipment_key"), "keys")
    with pytest.raises(ValueError, match="clash"):
        adopt(
            warehouse,
            schema.DIM_EQUIPMENT,
            make_input_df(spark, "equipment_registry", []),
        )


def test_audit_detects_each_constraint_violation_type(spark, warehouse):
    valid_row = {
        "measurement_id": 1,
        "equipment_key": 1,
        "time_key": 2024010100,
        "source_system": "Pump",
        "label_binary": 0,
    }
    history = [
        valid_row,
        {**valid_row, "label_binary": None},
        {**valid_row, "measurement_id": 2, "equipment_key": 5},
    ]
    registry = [{"equipment_key": 1, "source_system": "pump", "pump_id": "1" * 21}]
    import_history(
        warehouse,
        make_input_df(spark, "equipment_registry", registry),
        make_input_df(spark, "sensor_history", history),
    )
    assert collect_sorted_rows(count_violations(warehouse)) == [
        ("dim_equipment", "pump_id", "length", 1),
        ("dim_equipment", "source_system", "domain", 1),
        ("fact_sensor_readings", "equipment_key", "foreign_key", 1),
        ("fact_sensor_readings", "label_binary", "required", 1),
        ("fact_sensor_readings", "measurement_id", "unique", 2),
    ]
