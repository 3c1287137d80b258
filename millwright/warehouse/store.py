"""Warehouse storage: manages the star schema tables under a single location and namespace."""

import uuid
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millwright.scratch import new_scratch_path
from millwright.sources.folders import Folder
from millwright.sources.stored import StoredTable
from millwright.warehouse.catalog import Namespace
from millwright.warehouse.schema import ALL_TABLES, FACT_FLEET_EVENTS, FACT_TRUCK, Table

DEFAULT_NAMESPACE = "maintenance"


class Warehouse:
    """Opens the warehouse at a location, which need not exist yet.

    All state is stored in files, so the warehouse survives a restart even if the catalog is not persistent.
    ``load_time`` is the audit timestamp for rows added by this run, and defaults to the current UTC time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str = DEFAULT_NAMESPACE,
        load_time: datetime | None = None,
    ):
        self.spark = spark
        self.load_time = load_time or datetime.now(UTC).replace(tzinfo=None)
        self._folder = Folder(spark, location)
        self._opened: dict[str, StoredTable] = {}
        self.namespace = Namespace(spark, namespace, self._folder.path)
        self.namespace.check_ownership()
        if self._folder.names():
            self.create(*self.tables())

    @classmethod
    def temporary(
        cls, spark: SparkSession, load_time: datetime | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"{DEFAULT_NAMESPACE}_{uuid.uuid4().hex[:12]}",
            load_time,
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        stored_table = self._stored(table)
        return stored_table.exists() and stored_table.is_renamed() == bool(
            table.renamed_from
        )

    def tables(self) -> list[Table]:
        """List the existing tables, dimensions first."""
        return [table for table in ALL_TABLES if self.has(table)]

    def current(self, table: Table) -> Table:
        """Resolve a table to its current definition, since consolidation renames the truck fact table."""
        return (
            FACT_FLEET_EVENTS
            if table is FACT_TRUCK and self.has(FACT_FLEET_EVENTS)
            else table
        )

    def create(self, *tables: Table) -> None:
        """Create the given tables if they do not exist, and register them all in the catalog.

        A table with ``renamed_from`` set replaces the original and keeps its rows. No files are moved.
        """
        for table in map(self.current, tables):
            stored_table = self._stored(table)
            if not stored_table.exists():
                stored_table.empty()
            if table.renamed_from and not stored_table.is_renamed():
                self.namespace.withdraw(table.renamed_from)
                stored_table.mark_renamed()
            self.namespace.publish(table.name, stored_table)

    def batches(self, table: Table) -> list[str]:
        """List the names of the table's committed batches, oldest first."""
        return list(self._stored(table).batches())

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._stored(table).read()

    def read_batches(self, table: Table, batches: Collection[str]) -> DataFrame:
        """Read the rows written by the given batches."""
        return self._stored(table).read_batches(batches)

    def highest_key(self, table: Table) -> int:
        """Return the high-water mark for assigning new keys, or 0 if the table is empty."""
        return self._stored(table).highest_key() or 0

    def append(self, table: Table, df: DataFrame, batch: str) -> int:
        """Append atomically by column name and return the number of rows written. Idempotent per batch name."""
        if table.renamed_from and not self.has(table):
            self.create(table)
        df = table.conform(df, self.load_time)
        if table.sorted_by:
            df = df.sortWithinPartitions(*map(expr, table.sorted_by))
        rows_written = self._stored(table).append(df, batch)
        self.namespace.publish(table.name, self._stored(table), batch)
        return rows_written

    def drop(self, *tables: Table) -> None:
        """Drop the given tables if they exist. Data files are not deleted; see ``unused_folders``."""
        for table in filter(self.has, tables):
            self.namespace.withdraw(table.name)
            self._stored(table).drop()

    def reset(self, drop_namespace: bool = False) -> None:
        """Truncate all tables, or drop them along with the namespace if ``drop_namespace`` is set.

        Facts are removed before dimensions, so an interrupted reset leaves no orphaned fact rows.
        """
        tables = self.tables()[::-1]
        if drop_namespace:
            self.drop(*tables)
            self.namespace.drop()
            return
        for table in tables:
            self.namespace.hide_rows(table.name, self._stored(table))
            self._stored(table).empty()

    def unused_folders(self) -> list[str]:
        """List Parquet directories orphaned by resets, drops or interrupted loads. A retention job may delete them."""
        tables = [table for table in ALL_TABLES if not table.renamed_from]
        return [
            folder
            for table in tables
            for folder in self._stored(table).unused_folders()
        ]

    def _stored(self, table: Table) -> StoredTable:
        name = table.renamed_from or table.name
        if name not in self._opened:
            key_column = table.key if table.fields[0].data_type == "bigint" else None
            self._opened[name] = StoredTable(
                self.spark, f"{self._folder.path}/{name}", table.ddl, key_column
            )
        return self._opened[name]
