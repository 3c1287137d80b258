"""The equipment dimension, which assigns each unit a stable surrogate key."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from millwright.operators.keyed import join_lookup
from millwright.operators.slices import assign_row_numbers
from millwright.operators.unions import union_by_name
from millwright.scratch import checkpoint
from millwright.session import run_concurrently
from millwright.sources.inputs import create_local_dataframe
from millwright.warehouse.schema import DIM_EQUIPMENT
from millwright.warehouse.store import Warehouse


@dataclass(frozen=True)
class EquipmentKind:
    """Attributes shared by all units from one source, and the dimension column that holds their natural key."""

    id_column: str
    equipment_type: str
    manufacturer: str
    source_system: str


MACHINE = EquipmentKind("machine_id", "CNC_Machine", "Siemens", "AI4I")
TRUCK = EquipmentKind("vehicle_id", "Truck", "SCANIA", "SCANIA")
COMPRESSOR = EquipmentKind("compressor_id", "AirCompressor", "Knorr-Bremse", "MetroPT3")
PUMP = EquipmentKind("pump_id", "IndustrialPump", "Grundfos", "Pump")
KINDS = (MACHINE, TRUCK, COMPRESSOR, PUMP)

# Units seeded into every warehouse.
FIXED_UNITS = {MACHINE: "M001", COMPRESSOR: "COMP_001"}


def natural_id() -> Column:
    """Return a dimension row's natural key from its source system."""
    return coalesce(*[kind.id_column for kind in KINDS]).alias("natural_id")


def find_first_occurrences(df: DataFrame, unit_id: Column, order: str) -> DataFrame:
    """Return each distinct non-null ID as a string ``natural_id``, with its minimum ``order`` as ``first_seen``."""
    occurrences_df = (
        df.where(unit_id.isNotNull())
        .groupBy(unit_id.alias("unit_id"))
        .agg(F.min(order).alias("first_seen"))
    )
    return occurrences_df.select(
        col("unit_id").cast("string").alias("natural_id"), "first_seen"
    )


def create_single_occurrence(spark: SparkSession, unit_id: str) -> DataFrame:
    """Create a single-row DataFrame for a known unit, with the same columns as ``find_first_occurrences``."""
    return create_local_dataframe(
        spark, [(unit_id, 0)], "natural_id string, first_seen bigint"
    )


def register_units(
    warehouse: Warehouse, occurrences_by_kind: Mapping[EquipmentKind, DataFrame]
) -> int:
    """Insert units that are missing from the dimension and return the number inserted.

    Surrogate keys continue from the current maximum, ordered by kind (in mapping order) and then by first occurrence.
    """
    dimension_df = warehouse.read(DIM_EQUIPMENT)
    unregistered_dfs = (
        _find_unregistered_units(dimension_df, kind, rank, df)
        for rank, (kind, df) in enumerate(occurrences_by_kind.items())
    )
    new_units_df, max_key = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(union_by_name(unregistered_dfs)),
        lambda: warehouse.highest_key(DIM_EQUIPMENT),
    )
    count = new_units_df.count()
    if not count:
        return 0
    keyed_df = assign_row_numbers(
        new_units_df,
        ["kind_rank", "first_seen"],
        "equipment_key",
        max_key + 1,
        at_most=count,
    )
    return warehouse.append(DIM_EQUIPMENT, keyed_df, f"keys_after_{max_key}")


def _find_unregistered_units(
    dimension_df: DataFrame, kind: EquipmentKind, rank: int, occurrences_df: DataFrame
) -> DataFrame:
    return (
        occurrences_df.withColumnRenamed("natural_id", kind.id_column)
        .join(dimension_df.select(kind.id_column), kind.id_column, "left_anti")
        .withColumns(
            {
                "equipment_type": lit(kind.equipment_type),
                "manufacturer": lit(kind.manufacturer),
                "source_system": lit(kind.source_system),
                "kind_rank": lit(rank),
            }
        )
    )


def find_equipment_key(
    dimension_df: DataFrame, kind: EquipmentKind, unit_id: str
) -> int | None:
    """Return a unit's surrogate key (the lowest if it has duplicates), or ``None`` if it is not registered."""
    return (
        dimension_df.where(col(kind.id_column) == unit_id)
        .agg(F.min("equipment_key"))
        .first()[0]
    )


def with_equipment_keys(
    df: DataFrame, dimension_df: DataFrame, kind: EquipmentKind
) -> DataFrame:
    """Add ``equipment_key`` by joining on ``kind.id_column``, keeping unmatched rows.

    Duplicates resolve to the lowest key, as in ``find_equipment_key``.
    """
    keys_df = (
        dimension_df.where(col(kind.id_column).isNotNull())
        .groupBy(col(kind.id_column).alias("natural_id"))
        .agg(F.min("equipment_key").alias("equipment_key"))
    )
    with_natural_id_df = df.withColumn("natural_id", col(kind.id_column).cast("string"))
    return join_lookup(with_natural_id_df, keys_df, ["natural_id"]).drop("natural_id")
