"""Exposes the warehouse to SQL users as a namespace of external tables, with one partition per committed batch."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

from millwright.sources.stored import StoredTable


class Namespace:
    """Registers stored tables in Spark's catalog. The tables are external, so these operations never delete data."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A namespace is named with letters, digits and underscores: {name!r}"
            )
        self.spark = spark
        self.name = name
        # Dropping a namespace also deletes its directory, so no data may be stored there.
        self._own_folder = f"{location}/_namespace"

    def publish(
        self, name: str, table: StoredTable, new_batch: str | None = None
    ) -> None:
        """Create the namespace and table if needed, and register all committed batches as partitions.

        If ``new_batch`` is given and the table exists, all other batches are assumed to be registered already.
        """
        if not self.spark.catalog.tableExists(f"{self.name}.{name}"):
            new_batch = None
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.name} LOCATION {_sql_string_literal(self._own_folder)}"
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name}.{name} ({table.schema.toDDL()}, batch string) "
                f"USING parquet PARTITIONED BY (batch) LOCATION {_sql_string_literal(table.path)}"
            )
        partitions = [
            f"PARTITION (batch = {_sql_string_literal(batch)}) LOCATION {_sql_string_literal(f'{table.path}/{subfolder}')}"
            for batch, subfolder in table.batches().items()
            if new_batch in (None, batch)
        ]
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name}.{name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )

    def hide_rows(self, name: str, table: StoredTable) -> None:
        """Drop the table's partitions from the catalog, keeping the table definition."""
        partitions = [
            f"PARTITION (batch = {_sql_string_literal(batch)})"
            for batch in table.batches()
        ]
        if partitions and self.spark.catalog.tableExists(f"{self.name}.{name}"):
            self.spark.sql(
                f"ALTER TABLE {self.name}.{name} DROP IF EXISTS {', '.join(partitions)}"
            )

    def withdraw(self, name: str) -> None:
        """Drop a table from the catalog."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}.{name}")

    def drop(self) -> None:
        """Drop the namespace. Fails if it still contains tables, including any created by other users."""
        self.spark.sql(f"DROP NAMESPACE IF EXISTS {self.name} RESTRICT")

    def check_ownership(self) -> None:
        """Raise ``ValueError`` if the namespace exists but does not belong to this warehouse."""
        if self.spark.catalog.databaseExists(self.name):
            location = unquote(self.spark.catalog.getDatabase(self.name).locationUri)
            if location != self._own_folder:
                raise ValueError(
                    f"The namespace {self.name} is already used for another location: {location}"
                )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
