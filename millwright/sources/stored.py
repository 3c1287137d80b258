"""Parquet tables with atomic, idempotent writes of named batches.

Each batch is written to a new numbered subfolder and is committed once Spark writes ``_SUCCESS`` there. Readers
never see a partial batch, an interrupted write leaves the previous state readable, and committed batches are
skipped on retry. Files are never modified or deleted, so a DataFrame is a snapshot of the table at read time.
Concurrent writers are not supported. Empty marker folders prefixed with '_' record other table events.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, greatest, lit, pmod
from pyspark.sql.types import StructType

from millwright.functions.columns import ColumnOrName
from millwright.functions.numbers import integer_divide
from millwright.sources.folders import Folder, literal_path
from millwright.sources.inputs import create_local_dataframe

MAX_PARTITIONS = 4096

_ENTRY_PATTERN = re.compile(r"\d{8}-.+")
_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.+-]*", re.ASCII)
_TRUNCATED_MARKER = "_emptied"
_DROPPED_MARKER = "_dropped"
_RENAMED_MARKER = "_renamed"
_MAX_KEY_PREFIX = "_highest_key_"
# A compacted batch's name encodes its tier and the sequence numbers of the first and last entries it replaces.
_COMPACTED_PATTERN = re.compile(r"compacted\.(?P<tier>\d+)\.(?P<first>\d{8})\.\d{8}")
_PARTITION_COLUMN = "part"
_MAX_PUSHED_RANGES = 64


class StoredTable:
    """A table written by appending batches. Tracks the maximum value of the optional integer column ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: str | None = None,
    ):
        self.spark = spark
        self._key = key
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self._known_complete: set[str] = set()

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    def exists(self) -> bool:
        """Return whether the table has been created or written to, and not dropped since."""
        entries = self._entries()
        return bool(entries) and _get_batch_name(entries[-1]) != _DROPPED_MARKER

    def is_renamed(self) -> bool:
        """Return whether ``mark_renamed`` has been called since the table was last dropped."""
        return [
            name
            for name in map(_get_batch_name, self._entries())
            if name in (_RENAMED_MARKER, _DROPPED_MARKER)
        ][-1:] == [_RENAMED_MARKER]

    def batches(self) -> dict[str, str]:
        """Map the name of each live, committed batch to its subfolder, oldest first."""
        live_entries, compacted_from = [], "~"
        for entry in reversed(self._entries()):
            if _get_batch_name(entry) in (_TRUNCATED_MARKER, _DROPPED_MARKER):
                break
            if entry < compacted_from and (
                entry in self._known_complete
                or self._folder.contains(f"{entry}/_SUCCESS")
            ):
                self._known_complete.add(entry)
                live_entries.append(entry)
                tier, start = _parse_tier_and_start(entry)
                compacted_from = start if tier else compacted_from
        return {_get_batch_name(entry): entry for entry in reversed(live_entries)}

    def highest_key(self) -> int | None:
        """Return the maximum key from the latest batch's marker, scanning only if an interrupted write left none."""
        for entry in list(self.batches().values())[-1:]:
            for name in self._folder.names(entry):
                if name.startswith(_MAX_KEY_PREFIX):
                    return json.loads(name.removeprefix(_MAX_KEY_PREFIX))
            return self.read().agg(F.max(self._key)).first()[0]
        return None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self._live_subfolders())

    def read_batches(self, batch_names: Collection[str]) -> DataFrame:
        """Read the rows written by the given batches."""
        return self._scan(
            subfolder
            for name, subfolder in self.batches().items()
            if name in batch_names
        )

    def append(self, df: DataFrame, batch_name: str) -> int:
        """Append ``df`` as a batch unless ``batch_name`` is already committed. Return the number of rows written."""
        return (
            0
            if batch_name in self.batches()
            else self._write(df, self._new_batch_entry(batch_name))
        )

    def compact(self, fan_in: int) -> None:
        """Compact the latest ``fan_in`` batches into one batch of the next tier, repeating while they share a tier.

        Tiered compaction keeps both the batch count and write amplification logarithmic in the number of batches
        written. The names of replaced batches are no longer tracked, so callers must not append them again.
        """
        while (
            len(latest_batches := dict(list(self.batches().items())[-fan_in:]))
            == fan_in
        ):
            tiers, starts = zip(
                *map(_parse_tier_and_start, latest_batches.values()), strict=True
            )
            if len(set(tiers)) > 1:
                return
            batch_name = f"compacted.{tiers[0] + 1}.{starts[0]}.{max(latest_batches.values())[:8]}"
            self._write(self.read_batches(latest_batches), self._next_entry(batch_name))

    def mark_renamed(self) -> None:
        """Record that the table now uses its alternate name."""
        self._folder.make(self._next_entry(_RENAMED_MARKER))

    def empty(self) -> None:
        """Logically truncate the table, creating it if it does not exist."""
        self._folder.make(self._next_entry(_TRUNCATED_MARKER))

    def drop(self) -> None:
        """Mark the table as dropped."""
        self._folder.make(self._next_entry(_DROPPED_MARKER))

    def unused_folders(self) -> list[str]:
        """List folders whose Parquet files new reads no longer need, for a retention job to vacuum between writes.

        The folders and their ``_SUCCESS`` markers must be kept because they form the table's commit history.
        """
        live = set(self._live_subfolders())
        return [
            f"{self.path}/{subfolder}"
            for subfolder in self._written_subfolders()
            if subfolder not in live
        ]

    def _live_subfolders(self) -> list[str]:
        return list(self.batches().values())

    def _written_subfolders(self) -> list[str]:
        return [
            entry
            for entry in self._entries()
            if _get_batch_name(entry)
            not in (_TRUNCATED_MARKER, _DROPPED_MARKER, _RENAMED_MARKER)
        ]

    def _write(self, df: DataFrame, entry: str) -> int:
        metrics = Observation()
        max_key = (
            greatest(F.max(self._key), lit(self.highest_key()))
            if self._key
            else lit(None)
        )
        output_df = self._arrange(df.to(self.schema.toNullable()))
        (
            output_df.observe(
                metrics, count("*").alias("rows"), max_key.alias("highest")
            )
            .write.mode("append")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*output_df.columns[len(self.schema) :])
            .parquet(f"{self.path}/{entry}")
        )
        if self._key:
            self._folder.make(
                f"{entry}/{_MAX_KEY_PREFIX}{json.dumps(metrics.get['highest'])}"
            )
        return metrics.get["rows"]

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Prepare rows for writing. Columns appended after those in the table schema become partition columns."""
        return df

    def _entries(self) -> list[str]:
        return [name for name in self._folder.names() if _ENTRY_PATTERN.fullmatch(name)]

    def _new_batch_entry(self, batch_name: str) -> str:
        if not _BATCH_NAME_PATTERN.fullmatch(batch_name):
            raise ValueError(
                f"A batch name starts with a letter or digit and may also hold '_.+-': {batch_name!r}"
            )
        return self._next_entry(batch_name)

    def _next_entry(self, name: str) -> str:
        last_sequence_no = max(
            (int(entry.partition("-")[0]) for entry in self._entries()), default=0
        )
        return f"{last_sequence_no + 1:08d}-{name}"

    def _scan(self, subfolders: Iterable[str]) -> DataFrame:
        paths = [literal_path(f"{self.path}/{subfolder}") for subfolder in subfolders]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class MergeOnReadTable(StoredTable):
    """A table in which each batch writes only its own changes, and ``merge_fn`` merges them at read time.

    Pre-merging any subset of the changes must not alter the result, since batch writes and compaction both do so.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._fold = merge_fn

    def read(self) -> DataFrame:
        return self._arrange(super().read())

    def _arrange(self, df: DataFrame) -> DataFrame:
        return self._fold(df).to(self.schema)


class PartitionedTable(StoredTable):
    """An append-only table that supports partition pruning.

    ``partition_expr`` must map each row to one of a bounded set of non-null integers, and must not change for
    the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_expr: Column,
    ):
        super().__init__(spark, path, schema)
        self._partition = partition_expr
        self._known_pieces: dict[str, list[tuple[int, str]]] = {}

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return set(df.agg(collect_set(self._partition)).first()[0])

    def partitions(self) -> set[int]:
        """Return the partitions that have been written."""
        return {partition for partition, _ in self._pieces()}

    def read_partitions(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions without opening files in any other partition."""
        return self._scan(
            subfolder
            for partition, subfolder in self._pieces()
            if partition in partitions
        )

    def append_unseen(self, df: DataFrame, key: str, batch_name: str) -> DataFrame:
        """Deduplicate ``df``, append the rows whose key is not yet stored, and return the rows the batch added.

        Rows with the same key must be exact duplicates, so they share a partition. The lookup therefore scans
        only the affected partitions, within the range of incoming keys for each.
        """
        if batch_name not in self.batches():
            existing_keys_df = self._keys_near(df, key)
            self.append(
                df.distinct().join(existing_keys_df, key, "left_anti"), batch_name
            )
        return self.read_batches([batch_name])

    def _keys_near(self, df: DataFrame, key: str) -> DataFrame:
        existing = self.partitions()
        key_bounds = (
            df.groupBy(self._partition).agg(F.min(key), F.max(key)).collect()
            if existing
            else []
        )
        filters = {
            partition: f"`{key}` BETWEEN {low} AND {high}"
            for partition, low, high in key_bounds
            if partition in existing
        }
        keys_df = self.read_partitions(filters).select(key)
        return (
            keys_df.where(" OR ".join(filters.values()))
            if 0 < len(filters) <= _MAX_PUSHED_RANGES
            else keys_df
        )

    def _stored_partitions_of(self, df: DataFrame) -> set[int]:
        existing = self.partitions()
        return existing & self.partitions_of(df) if existing else existing

    def _pieces(self) -> list[tuple[int, str]]:
        """Return the ``(partition, subfolder)`` pairs of all live batches, oldest first."""
        return [
            pair for entry in self.batches().values() for pair in self._pieces_in(entry)
        ]

    def _pieces_in(self, entry: str) -> list[tuple[int, str]]:
        if entry in self._known_pieces:
            return self._known_pieces[entry]
        names = [
            name
            for name in self._folder.names(entry)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        partition_folders = [
            (int(name.partition("=")[2]), f"{entry}/{name}") for name in names
        ]
        if entry in self._known_complete:
            self._known_pieces[entry] = partition_folders
        return partition_folders

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self._partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        return rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, df.columns[0])


class CopyOnWriteTable(PartitionedTable):
    """An updatable table in which each batch overwrites only the partitions it has rows for."""

    def replace(
        self, partitions: Collection[int], df: DataFrame, batch_name: str
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows."""
        if batch_name not in self.batches():
            entry = self._new_batch_entry(batch_name)
            for partition in partitions:
                self._folder.make(f"{entry}/{_PARTITION_COLUMN}={partition}")
            self._write(df, entry)

    def merge(
        self,
        changes_df: DataFrame,
        batch_name: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``changes_df``, unless ``batch_name`` is already committed.

        ``merge_fn`` receives the union of their existing rows and the changes, and returns their new contents.
        """
        if batch_name not in self.batches():
            affected = self._stored_partitions_of(changes_df)
            self.replace(
                affected,
                merge_fn(self.read_partitions(affected).unionByName(changes_df)),
                batch_name,
            )

    def _pieces(self) -> list[tuple[int, str]]:
        """Return only the latest version of each partition."""
        return list(dict(super()._pieces()).items())

    def _live_subfolders(self) -> list[str]:
        return [subfolder for _, subfolder in self._pieces()]

    def _written_subfolders(self) -> list[str]:
        return [
            subfolder
            for entry in super()._written_subfolders()
            for _, subfolder in self._pieces_in(entry)
        ]


def range_partition(column: ColumnOrName, width: int) -> Column:
    """Range-partition by an ID or time column to co-locate rows that tend to change together.

    Partition numbers wrap at ``MAX_PARTITIONS``, which bounds the partition count even for sparse values.
    """
    return pmod(integer_divide(column, width), lit(MAX_PARTITIONS))


def _get_batch_name(entry: str) -> str:
    return entry.partition("-")[2]


def _parse_tier_and_start(entry: str) -> tuple[int, str]:
    """Return an entry's compaction tier (0 if uncompacted) and the sequence number of the first entry it covers."""
    match = _COMPACTED_PATTERN.fullmatch(_get_batch_name(entry))
    return (int(match["tier"]), match["first"]) if match else (0, entry[:8])
