"""Query the warehouse fact tables.

Each batch of facts is written sorted by label, month, equipment and time. The filters are simple comparisons on
stored columns, so they are pushed down to the Parquet reader, which uses statistics to skip row groups and pages.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from millwright.feeds import ALL_FEEDS
from millwright.functions.columns import all_of
from millwright.operators.keyed import join_lookup
from millwright.operators.unions import union_by_name
from millwright.plans.consolidation import consolidate
from millwright.plans.table_loads import load_tables
from millwright.session import run_concurrently
from millwright.warehouse.equipment import natural_id
from millwright.warehouse.schema import (
    DIM_EQUIPMENT,
    FACT_COMPRESSOR,
    FACT_FLEET_EVENTS,
    FACT_MACHINE,
    FACT_PUMP,
    FACT_UNIFIED,
    Table,
)
from millwright.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_SOURCE_SYSTEM_BY_TABLE = {
    feed.fact.name: feed.kind.source_system for feed in ALL_FEEDS
}


@dataclass(frozen=True)
class FactFilter:
    """Filter conditions combined with AND. Fields set to ``None`` are ignored, and null column values never match.

    The hour bounds are inclusive yyyyMMddHH keys. Truck facts have no calendar time, so hour bounds raise an error.
    """

    source: str | None = None
    first_hour: int | None = None
    last_hour: int | None = None
    equipment_key: int | None = None
    failed: bool | None = None

    def condition(self, table: Table) -> Column:
        """Build the filter predicate for the given fact table."""
        column_names = {field.name for field in table.fields}
        conditions = []
        if "time_key" not in column_names and (self.first_hour, self.last_hour) != (
            None,
            None,
        ):
            raise ValueError(f"{table.name} has no calendar time")
        if self.source is not None:
            table_source = _SOURCE_SYSTEM_BY_TABLE.get(table.renamed_from or table.name)
            conditions.append(
                (lit(table_source) if table_source else col("source_system"))
                == self.source
            )
        if self.first_hour is not None:
            conditions.append(col("time_key") >= self.first_hour)
        if self.last_hour is not None:
            conditions.append(col("time_key") <= self.last_hour)
        if self.equipment_key is not None:
            conditions.append(col("equipment_key") == self.equipment_key)
        if self.failed is not None:
            conditions.append(
                expr(table.failure) if self.failed else ~expr(table.failure)
            )
        return all_of(conditions)


@dataclass(frozen=True)
class ScanReport:
    """Scan metrics for a filter, with table totals. A file counts as opened even if only its footer was read."""

    table: str
    rows_matched: int
    rows_read: int
    rows_in_table: int
    files_opened: int
    files_in_table: int


def filter_facts(warehouse: Warehouse, table: Table, wanted: FactFilter) -> DataFrame:
    """Return the stored facts that match the filter."""
    table = warehouse.current(table)
    if not warehouse.has(table):
        raise ValueError(f"The warehouse has no table {table.name}")
    return warehouse.read(table).where(wanted.condition(table))


def measure_filter(
    warehouse: Warehouse,
    table: Table,
    wanted: FactFilter,
    total_rows: int | None = None,
) -> ScanReport:
    """Execute a filter without collecting its rows and return the scan metrics.

    Pass the table's row count as ``total_rows`` to avoid recounting it for every filter.
    """
    execution = (
        filter_facts(warehouse, table, wanted).select(table.key)._jdf.queryExecution()
    )
    rows_matched = execution.toRdd().count()
    metrics = execution.executedPlan().collectLeaves().head().metrics()
    # The plan has no file scan if the table is empty or the predicate is always false.
    is_file_scan = metrics.contains("numFiles")
    rows_read, files_opened = (
        metrics.apply(name).value() if is_file_scan else 0
        for name in ("numOutputRows", "numFiles")
    )
    table_df = warehouse.read(table)
    total_rows = table_df.count() if total_rows is None else total_rows
    return ScanReport(
        table.name,
        rows_matched,
        rows_read,
        total_rows,
        files_opened,
        len(table_df.inputFiles()),
    )


def filter_warehouse_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run separate filters for failures, one week, the newest unit and pumps. Loads a new warehouse by default."""
    sizes = {}
    if warehouse is None:
        warehouse = Warehouse.temporary(spark)
        load_tables(warehouse, data_dir)
        sizes = {summary.table: summary.facts for summary in consolidate(warehouse)}
    hourly_tables = (FACT_MACHINE, FACT_COMPRESSOR, FACT_PUMP, FACT_UNIFIED)
    week_filter = FactFilter(first_hour=2024010106, last_hour=2024010805)
    filters = [
        *[
            (table, "failed", FactFilter(failed=True))
            for table in (*hourly_tables, FACT_FLEET_EVENTS)
        ],
        *[(table, "time", week_filter) for table in hourly_tables],
        (FACT_UNIFIED, "source", FactFilter(source="Pump")),
        (FACT_UNIFIED, "combined", replace(week_filter, source="Pump", failed=True)),
    ]
    for table in (FACT_FLEET_EVENTS, FACT_UNIFIED):
        sizes[table.name], max_equipment_key = (
            warehouse.read(table).agg(count("*"), F.max("equipment_key")).first()
        )
        if max_equipment_key is not None:
            filters.append(
                (table, "equipment", FactFilter(equipment_key=max_equipment_key))
            )
    sizes |= {
        table.name: warehouse.read(table).count()
        for table in hourly_tables
        if table.name not in sizes
    }
    matches = run_concurrently(
        spark,
        *[
            partial(_get_matches_with_scan_metrics, warehouse, sizes, *spec)
            for spec in filters
        ],
    )
    return union_by_name(matches).select(
        "table_name", "filter_name", "measurement_id", "equipment_key", "time_key"
    )


def get_facts_by_delivery(warehouse: Warehouse) -> DataFrame:
    """Union the facts of all four sources into one schema, adding the natural id and per-feed delivery number."""
    batch_dfs = []
    for feed in ALL_FEEDS:
        table = warehouse.current(feed.fact)
        # Compressor readings are loaded without a failure label.
        failed = (
            lit(None).cast("boolean")
            if table is FACT_COMPRESSOR
            else expr(table.failure)
        )
        common_columns = {
            "source_system": lit(feed.kind.source_system),
            "failed": failed,
            "measures": table.measures(),
        }
        for delivery_no, batch in enumerate(warehouse.batches(table) or [None], 1):
            batch_dfs.append(
                warehouse.read_batches(table, [batch]).withColumns(
                    {**common_columns, "delivery_no": lit(delivery_no)}
                )
            )
    equipment_df = warehouse.read(DIM_EQUIPMENT).select("equipment_key", natural_id())
    key_columns = [
        "source_system",
        "measurement_id",
        "delivery_no",
        "equipment_key",
        "natural_id",
        "time_key",
        "time_step",
    ]
    return join_lookup(
        union_by_name(batch_dfs), equipment_df, ["equipment_key"]
    ).select(*key_columns, "failed", "measures")


def _get_matches_with_scan_metrics(
    warehouse: Warehouse,
    sizes: Mapping[str, int],
    table: Table,
    name: str,
    wanted: FactFilter,
) -> DataFrame:
    log.info(
        "Filter %s: %s",
        name,
        measure_filter(warehouse, table, wanted, sizes[table.name]),
    )
    labels = {"table_name": lit(table.name), "filter_name": lit(name)}
    return filter_facts(warehouse, table, wanted).withColumns(labels)
