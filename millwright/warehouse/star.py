"""Initializes a warehouse for loading. Every step is idempotent."""

from functools import partial

from pyspark.sql import DataFrame

from millwright.session import run_concurrently
from millwright.sources.inputs import create_local_dataframe
from millwright.warehouse.calendar import add_hours
from millwright.warehouse.equipment import (
    FIXED_UNITS,
    register_units,
    create_single_occurrence,
)
from millwright.warehouse.schema import (
    DIM_EQUIPMENT,
    DIM_FAILURE_TYPE,
    FACT_UNIFIED,
    FAILURE_TYPES,
    SOURCE_FACTS,
    Table,
)
from millwright.warehouse.store import Warehouse

_IMPORT_BATCH = "adopted"


def create_star(warehouse: Warehouse, registry: DataFrame | None = None) -> Warehouse:
    """Create the three dimensions and four source fact tables, and populate the calendar and failure types.

    The equipment dimension is initialized from ``registry`` if provided, and is otherwise created empty.
    """
    if registry is None:
        init_equipment = partial(warehouse.create, DIM_EQUIPMENT)
    else:
        init_equipment = partial(adopt, warehouse, DIM_EQUIPMENT, registry)
    run_concurrently(
        warehouse.spark,
        init_equipment,
        partial(add_hours, warehouse),
        partial(seed_failure_types, warehouse),
        partial(warehouse.create, *map(warehouse.current, SOURCE_FACTS)),
    )
    return warehouse


def import_history(
    warehouse: Warehouse, registry: DataFrame, history_df: DataFrame
) -> Warehouse:
    """Import equipment and unified readings from earlier loads, and populate the calendar."""
    run_concurrently(
        warehouse.spark,
        partial(add_hours, warehouse),
        partial(adopt, warehouse, DIM_EQUIPMENT, registry),
        partial(adopt, warehouse, FACT_UNIFIED, history_df),
    )
    return warehouse


def adopt(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Initialize a table by importing external rows as is, without validation."""
    if warehouse.batches(table)[:1] not in ([], [_IMPORT_BATCH]):
        raise ValueError(
            f"{table.name} already has rows whose keys could clash with adopted ones"
        )
    warehouse.append(table, rows, _IMPORT_BATCH)


def seed_failure_types(warehouse: Warehouse) -> None:
    """Populate the failure type dimension."""
    failure_types_df = create_local_dataframe(
        warehouse.spark, FAILURE_TYPES, DIM_FAILURE_TYPE.ddl
    )
    warehouse.append(DIM_FAILURE_TYPE, failure_types_df.coalesce(1), "seed")


def seed_equipment(warehouse: Warehouse) -> None:
    """Register any fixed units that are missing from the equipment dimension."""
    register_units(
        warehouse,
        {
            kind: create_single_occurrence(warehouse.spark, unit_id)
            for kind, unit_id in FIXED_UNITS.items()
        },
    )
