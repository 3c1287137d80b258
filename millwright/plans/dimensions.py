"""Jobs that create the warehouse and maintain its dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millwright.feeds import ALL_FEEDS, machines
from millwright.operators.keyed import join_lookup
from millwright.plans.verification import calendar_description, table_row_counts
from millwright.sources.inputs import read_input, read_inputs
from millwright.warehouse.calendar import HourRange, add_hours
from millwright.warehouse.equipment import KINDS, register_units
from millwright.warehouse.schema import DIM_EQUIPMENT, DIM_TIME
from millwright.warehouse.star import adopt, create_star, seed_equipment
from millwright.warehouse.store import Warehouse


def create_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the star schema from the equipment registry and return each table's row count."""
    warehouse = create_star(
        warehouse or Warehouse.temporary(spark),
        read_input(spark, data_dir, "equipment_registry"),
    )
    seed_equipment(warehouse)
    return table_row_counts(warehouse)


def extend_calendar(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Populate the time dimension incrementally, ending with the range of the machine feed's synthetic timestamps."""
    warehouse = warehouse or Warehouse.temporary(spark)
    cycle_count = read_input(spark, data_dir, "machine_cycles").count()
    machine_hours = HourRange.of_invented_clock(cycle_count, machines.CLOCK_STEP)
    for hours in (
        HourRange.years(2024, 2024),
        HourRange.years(2020, 2023),
        HourRange.years(2025, 2026),
        machine_hours,
    ):
        add_hours(warehouse, hours)
    return warehouse.read(DIM_TIME)


def describe_calendar(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the time dimension's coverage without modifying it.

    Defaults to a temporary warehouse populated by ``extend_calendar``.
    """
    if warehouse is None:
        warehouse = Warehouse.temporary(spark)
        extend_calendar(spark, data_dir, warehouse)
    return calendar_description(warehouse)


def register_equipment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add the feeds' unregistered units to the equipment dimension, and return it with those flagged ``is_new``."""
    warehouse = warehouse or Warehouse.temporary(spark)
    adopt(warehouse, DIM_EQUIPMENT, read_input(spark, data_dir, "equipment_registry"))
    max_existing_key = warehouse.highest_key(DIM_EQUIPMENT)
    register_units(
        warehouse,
        {
            feed.kind: feed.sightings(read_input(spark, data_dir, feed.name))
            for feed in ALL_FEEDS
        },
    )
    dimension = warehouse.read(DIM_EQUIPMENT).drop("created_at")
    return dimension.withColumn("is_new", col("equipment_key") > max_existing_key)


def resolved_keys(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per dimension row and natural id, with the canonical surrogate key that the id resolves to.

    ``own_facts`` counts the facts referencing the row's key; ``all_facts`` counts those across all keys for the id.
    """
    natural_key = ["id_column", "natural_id"]
    fact_counts = facts.groupBy("equipment_key").agg(count("*").alias("own_facts"))
    registrations = (
        dimension.join(fact_counts, "equipment_key", "left")
        .fillna({"own_facts": 0})
        .unpivot(
            ["equipment_key", "own_facts"],
            [kind.id_column for kind in KINDS],
            *natural_key
        )
        .where(col("natural_id").isNotNull())
    )
    units = registrations.groupBy(*natural_key).agg(
        F.min("equipment_key").alias("resolved_key"),
        count("*").alias("registrations"),
        F.sum("own_facts").alias("all_facts"),
    )
    return join_lookup(registrations, units, natural_key).select(
        "equipment_key",
        *natural_key,
        "resolved_key",
        "registrations",
        "own_facts",
        "all_facts"
    )


def resolve_equipment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate equipment registrations to a canonical key, and count the facts referencing each key."""
    return resolved_keys(
        *read_inputs(spark, data_dir, "equipment_registry", "sensor_history")
    )
