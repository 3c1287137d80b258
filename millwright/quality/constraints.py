"""Validate tables against the constraints declared in the star schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from millwright.operators.constraints import (
    find_invalid_strings,
    find_missing_values,
    find_orphan_keys,
    find_duplicate_keys,
)
from millwright.operators.unions import union_by_name
from millwright.sources.inputs import read_input, read_inputs
from millwright.sources.schemas import MACHINE_MEASURES
from millwright.warehouse.calendar import STANDARD_HOURS
from millwright.warehouse.schema import DIM_EQUIPMENT, DIM_TIME, FACT_UNIFIED, Table
from millwright.warehouse.star import import_history
from millwright.warehouse.store import Warehouse

# Input tables that are legacy versions of warehouse tables.
_LEGACY_TABLES = {"equipment_registry": DIM_EQUIPMENT, "sensor_history": FACT_UNIFIED}

# Feed columns that populate required fact columns.
_REQUIRED_IN_FEEDS = {
    "machine_cycles": ("udi", *MACHINE_MEASURES),
    "pump_readings": ("pump_id", "maintenance_flag"),
    "truck_readouts": ("vehicle_id", "time_step"),
}


def find_string_violations(df: DataFrame, table: Table) -> DataFrame:
    """Find strings that violate the table's maximum length or allowed-value constraints."""
    max_lengths = {field.name: field.width for field in table.fields if field.width}
    allowed_values = {
        field.name: field.allowed for field in table.fields if field.allowed
    }
    return find_invalid_strings(df, table.key, max_lengths, allowed_values)


def find_foreign_key_violations(
    df: DataFrame, table: Table, read_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Find foreign key values with no matching row in the parent table."""
    foreign_keys = [field for field in table.fields if field.parent]
    return union_by_name(
        find_orphan_keys(df, table.key, field.name, read_parent(field.parent))
        for field in foreign_keys
    )


def count_violations(warehouse: Warehouse) -> DataFrame:
    """Count the violating rows per stored table, column and rule. Satisfied constraints are omitted."""
    violations_df = _union_findings(
        {
            table.name: _find_table_violations(warehouse, table)
            for table in warehouse.tables()
        }
    )
    return violations_df.groupBy("table_name", "column_name", "rule").agg(
        F.sum("row_count").alias("row_count")
    )


def _find_table_violations(warehouse: Warehouse, table: Table) -> DataFrame:
    table_df = warehouse.read(table)
    missing_df = find_missing_values(table_df, table.key, _required_columns(table))
    findings = [
        missing_df.withColumnRenamed("violations", "row_count").withColumn(
            "rule", lit("required")
        )
    ]
    for name in (field.name for field in table.fields if field.unique):
        duplicates_df = find_duplicate_keys(table_df.select(name).dropna(), name)
        findings.append(
            duplicates_df.withColumns({"column_name": lit(name), "rule": lit("unique")})
        )
    if any(field.parent for field in table.fields):
        findings.append(
            find_foreign_key_violations(table_df, table, warehouse.read).withColumn(
                "rule", lit("foreign_key")
            )
        )
    if any(field.width for field in table.fields):
        findings.append(
            find_string_violations(table_df, table).withColumn("row_count", lit(1))
        )
    return union_by_name(
        df.select("column_name", "rule", "row_count") for df in findings
    )


def _required_columns(table: Table) -> list[str]:
    return [field.name for field in table.fields if field.required]


def _union_findings(findings: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in findings.items()
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate measurement ids in the sensor history, distinguishing exact duplicates from conflicting rows."""
    return find_duplicate_keys(
        read_input(spark, data_dir, "sensor_history"), FACT_UNIFIED.key
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in the legacy table and feed columns that the warehouse requires."""
    required = {
        name: _required_columns(table) for name, table in _LEGACY_TABLES.items()
    } | _REQUIRED_IN_FEEDS
    tables = {name: read_input(spark, data_dir, name) for name in required}
    return _union_findings(
        {
            name: find_missing_values(df, df.columns[0], required[name])
            for name, df in tables.items()
        }
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys in the sensor history with no match in the equipment registry or the standard calendar."""
    parent_dfs = {
        DIM_EQUIPMENT: read_input(spark, data_dir, "equipment_registry"),
        DIM_TIME: STANDARD_HOURS.rows(spark),
    }
    orphans_df = find_foreign_key_violations(
        read_input(spark, data_dir, "sensor_history"), FACT_UNIFIED, parent_dfs.get
    )
    return orphans_df.withColumnRenamed("first_row_id", "first_measurement_id")


def check_text_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disallowed source names and strings that exceed their column's maximum length in the legacy tables."""
    return _union_findings(
        {
            name: find_string_violations(read_input(spark, data_dir, name), table)
            for name, table in _LEGACY_TABLES.items()
        }
    )


def audit_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate all constraints on all tables. Defaults to a temporary warehouse loaded with the legacy tables."""
    if warehouse is None:
        warehouse = import_history(
            Warehouse.temporary(spark), *read_inputs(spark, data_dir, *_LEGACY_TABLES)
        )
    return count_violations(warehouse)
