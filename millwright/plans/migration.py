"""Migrate unvalidated legacy tables into a warehouse that enforces its constraints.

Each table is written as a single named batch, so an interrupted migration can be resumed by rerunning it.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from millwright.feeds.feed import MISSING_VALUE
from millwright.functions.columns import any_of
from millwright.functions.text import stored_width
from millwright.functions.times import calendar_hour
from millwright.operators.constraints import find_duplicate_keys
from millwright.operators.keyed import join_lookup
from millwright.operators.unions import union_by_name
from millwright.quality.constraints import count_violations
from millwright.scratch import materialize
from millwright.session import run_concurrently
from millwright.sources.inputs import read_inputs
from millwright.warehouse.calendar import add_hours
from millwright.warehouse.equipment import KINDS
from millwright.warehouse.quarantine import quarantine_rows
from millwright.warehouse.schema import (
    DIM_EQUIPMENT,
    FACT_UNIFIED,
    MERGED_KEYS,
    QUARANTINE,
    REKEYED_FACTS,
    Table,
)
from millwright.warehouse.star import adopt
from millwright.warehouse.store import Warehouse

log = logging.getLogger(__name__)

MIGRATED = "migrated"

_REGISTRY = "equipment_registry"
_HISTORY = "sensor_history"


def migrate(warehouse: Warehouse, registry: DataFrame, history: DataFrame) -> None:
    """Load the valid rows of both tables into a new warehouse and quarantine the invalid rows in full.

    Equipment is deduplicated on all four natural ids, keeping the lowest key, and its facts are remapped to that
    key. Raises ``RuntimeError`` if the fact counts do not reconcile or a stored table violates a declared constraint.
    """
    *_, flagged_df = run_concurrently(
        warehouse.spark,
        partial(add_hours, warehouse),
        partial(_migrate_equipment, warehouse, registry),
        partial(_flag_duplicate_ids, history),
    )
    _migrate_facts(warehouse, flagged_df, history.columns)

    input_count, stored_count, quarantined_count, violations = run_concurrently(
        warehouse.spark,
        history.count,
        warehouse.read(FACT_UNIFIED).count,
        warehouse.read_batches(QUARANTINE, [_HISTORY]).count,
        lambda: count_violations(warehouse).collect(),
    )
    log.info(
        "Of %d facts, %d are stored and %d quarantined",
        input_count,
        stored_count,
        quarantined_count,
    )
    if input_count != stored_count + quarantined_count:
        raise RuntimeError(
            f"Of {input_count} facts, {stored_count} are stored and {quarantined_count} quarantined"
        )
    if violations:
        raise RuntimeError(f"The migrated tables break constraints: {violations}")


def get_migration_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each legacy fact's original keys, outcome and new equipment key, using only the stored tables."""
    migrated_df = (
        warehouse.read(FACT_UNIFIED)
        .join(warehouse.read(REKEYED_FACTS), "measurement_id", "left")
        .select(
            "measurement_id",
            coalesce("old_equipment_key", "equipment_key").alias("equipment_key"),
            "time_key",
            lit(MIGRATED).alias("outcome"),
            col("equipment_key").alias("new_equipment_key"),
        )
    )
    keys = from_json(
        "record", "measurement_id bigint, equipment_key bigint, time_key bigint"
    )
    quarantined_df = warehouse.read_batches(QUARANTINE, [_HISTORY]).select(
        keys.alias("keys"), "reason"
    )
    return union_by_name(
        [migrated_df, quarantined_df.select("keys.*", col("reason").alias("outcome"))]
    )


def migrate_legacy_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Migrate the equipment registry and sensor history into a validated warehouse and return each fact's outcome."""
    warehouse = warehouse or Warehouse.temporary(spark)
    migrate(warehouse, *read_inputs(spark, data_dir, _REGISTRY, _HISTORY))
    return get_migration_outcomes(warehouse)


def _first_row_violation(table: Table) -> Column:
    """Return the first row-level constraint of the table that a row violates, or null if there is none."""
    missing = any_of(
        col(field.name).isNull() for field in table.fields if field.required
    )
    too_long = any_of(
        stored_width(field.name) > field.width for field in table.fields if field.width
    )
    not_allowed = any_of(
        ~col(field.name).isin(*field.allowed) for field in table.fields if field.allowed
    )
    return (
        when(missing, MISSING_VALUE)
        .when(too_long, "too_long")
        .when(not_allowed, "not_allowed")
    )


def _migrate_equipment(warehouse: Warehouse, registry: DataFrame) -> None:
    violation = _first_row_violation(DIM_EQUIPMENT)
    id_columns = [kind.id_column for kind in KINDS]
    # Rows with no natural id are treated as distinct units and are never merged.
    dedup_key = struct(
        *id_columns,
        when(coalesce(*id_columns).isNull(), col("equipment_key")).alias("nameless"),
    )
    valid_df = registry.where(violation.isNull()).withColumn("identity", dedup_key)
    min_keys_df = valid_df.groupBy("identity").agg(
        F.min("equipment_key").alias("merged_key")
    )
    merged_df = materialize(
        join_lookup(valid_df, min_keys_df, ["identity"]).drop("identity"),
        "merged-equipment",
    )
    adopt(
        warehouse,
        DIM_EQUIPMENT,
        merged_df.where(col("equipment_key") == col("merged_key")),
    )
    key_map_df = merged_df.select("equipment_key", "merged_key").toDF(
        "old_equipment_key", "equipment_key"
    )
    adopt(warehouse, MERGED_KEYS, key_map_df)
    quarantine_rows(
        warehouse,
        registry.where(violation.isNotNull()),
        _REGISTRY,
        violation,
        _REGISTRY,
    )


def _flag_duplicate_ids(history: DataFrame) -> DataFrame:
    """Add ``id_fault``: 'replay' for extra copies of an identical row, otherwise 'clash' if a different row shares the id.

    Only rows with a duplicate id are compared. The surviving copy is selected with an aggregation, so the copies
    of a heavily duplicated row are never all shuffled to a single task.
    """
    duplicate_ids_df = materialize(
        find_duplicate_keys(history, "measurement_id").select("measurement_id", "kind"),
        "repeated-ids",
    )
    duplicates_df = join_lookup(history, duplicate_ids_df, ["measurement_id"], "inner")
    numbered_df = materialize(
        duplicates_df.withColumn("copy_no", monotonically_increasing_id()),
        "repeated-facts",
    )
    originals_df = (
        numbered_df.groupBy(*history.columns)
        .agg(F.min("copy_no").alias("original_no"))
        .select("original_no")
    )
    violation = when(col("original_no").isNull(), "replay").when(
        col("kind") == "clash", "clash"
    )
    joined_df = numbered_df.join(
        originals_df, col("copy_no") == col("original_no"), "left"
    )
    unique_df = join_lookup(history, duplicate_ids_df, ["measurement_id"], "left_anti")
    return union_by_name(
        [unique_df, joined_df.select(*history.columns, violation.alias("id_fault"))]
    )


def _migrate_facts(
    warehouse: Warehouse, flagged_df: DataFrame, columns: list[str]
) -> None:
    new_key = col("new_equipment_key")
    mapped_df = join_lookup(
        flagged_df,
        warehouse.read(MERGED_KEYS).toDF("equipment_key", "new_equipment_key"),
        ["equipment_key"],
    )
    fk_violation = when(new_key.isNull(), "unknown_equipment").when(
        calendar_hour("time_key").isNull(), "unknown_hour"
    )
    checked_df = mapped_df.withColumn(
        "fault", coalesce("id_fault", _first_row_violation(FACT_UNIFIED), fk_violation)
    )
    valid_df = checked_df.where(col("fault").isNull())
    rejected_df = checked_df.where(col("fault").isNotNull())
    adopt(warehouse, FACT_UNIFIED, valid_df.withColumn("equipment_key", new_key))
    rekeyed_df = valid_df.where(col("equipment_key") != new_key).withColumnRenamed(
        "equipment_key", "old_equipment_key"
    )
    run_concurrently(
        warehouse.spark,
        partial(adopt, warehouse, REKEYED_FACTS, rekeyed_df),
        partial(
            quarantine_rows,
            warehouse,
            rejected_df,
            _HISTORY,
            col("fault"),
            _HISTORY,
            columns,
        ),
    )
