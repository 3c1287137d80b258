"""Tracks loaded files so that a growing directory can be loaded incrementally.

A file is identified by its path relative to the delivery directory and its content digest. Touching or restoring it,
or moving the whole directory, does not trigger a reload. Size and modification time are only used to skip rehashing.
"""

from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millwright.sources.files import FILE_KEY, Files, listed_files
from millwright.sources.inputs import create_local_dataframe
from millwright.warehouse.schema import (
    DELIVERED_FILES,
    DELIVERED_ROWS,
    FACT_UNIFIED,
    Table,
)
from millwright.warehouse.store import Warehouse

# Limits the file metadata held on the driver per delivery. Remaining files go into subsequent deliveries.
MAX_FILES_SETTING = "spark.millwright.maxFilesPerDelivery"

_DELIVERY_PREFIX = "files_"
_REDELIVERY_PREFIX = "seen_again_"
_DIRECT_SUFFIX = ".direct"


@dataclass(frozen=True)
class Delivery:
    """A group of files loaded together. ``is_last`` is false when more files may be pending."""

    name: str
    files: Files
    paths: list[str]
    is_last: bool


def batch_of(fact: Table, delivery: str) -> str:
    """Return a delivery's batch name in the tables shared by all sources."""
    return f"{fact.name}.{delivery}"


def direct_batch_of(fact: Table, delivery: str) -> str:
    """Return the batch name for delivery rows written directly to the unified table, bypassing ``fact``."""
    return batch_of(fact, delivery) + _DIRECT_SUFFIX


def next_delivery(
    warehouse: Warehouse,
    fact: Table,
    files: Files,
    reload_changed: bool = False,
    direct: bool = False,
) -> Delivery | None:
    """Record and return the next delivery of files to load, or ``None`` if there are none.

    An incomplete delivery is resumed first, with its original files and name. A loaded file whose content has
    changed raises ``ValueError``, unless ``reload_changed`` is set, in which case it is fully reloaded as a new file.
    With ``direct``, deliveries written directly to the unified table count as loaded.
    """
    max_files = int(warehouse.spark.conf.get(MAX_FILES_SETTING, "250000"))
    while True:
        recorded = [
            batch
            for batch in warehouse.batches(DELIVERED_FILES)
            if batch.startswith(batch_of(fact, ""))
        ]
        completed = _get_stored_deliveries(warehouse, fact, direct) | {
            batch for batch in recorded if _REDELIVERY_PREFIX in batch
        }
        loaded_df = warehouse.read_batches(DELIVERED_FILES, completed)
        unmatched_df = files.listing.join(
            loaded_df, [*FILE_KEY, "size_bytes", "modified_ms"], "left_anti"
        )
        candidates = _with_digests(
            files,
            unmatched_df.select(*files.listing.columns)
            .orderBy(*FILE_KEY)
            .take(max_files),
        )
        new_files = (
            _filter_new_files(loaded_df, candidates, reload_changed)
            if candidates and completed
            else candidates
        )
        if redelivered_files := list(set(candidates) - set(new_files)):
            _record_delivery(
                warehouse,
                redelivered_files,
                batch_of(fact, f"{_REDELIVERY_PREFIX}{len(recorded) + 1}"),
            )
        if new_files:
            break
        if len(candidates) < max_files:
            return None

    batch, selected_files = _find_resumable_delivery(
        warehouse, [batch for batch in recorded if batch not in completed], new_files
    )
    batch = batch or batch_of(fact, f"{_DELIVERY_PREFIX}{len(recorded) + 1}")
    _record_delivery(warehouse, selected_files, batch)
    return Delivery(
        batch.removeprefix(batch_of(fact, "")),
        listed_files(
            warehouse.spark, files.root, [file[:-1] for file in selected_files]
        ),
        [file.path for file in selected_files],
        is_last=len(selected_files) == len(new_files) and len(candidates) < max_files,
    )


def allocate_row_offset(
    warehouse: Warehouse, fact: Table, delivery: str, row_count: int
) -> int:
    """Record a delivery's row count, including rejected rows, and return the total for earlier deliveries."""
    batch = batch_of(fact, delivery)
    prior_batches = set(takewhile(batch.__ne__, warehouse.batches(DELIVERED_ROWS)))
    prior_batches &= _get_stored_deliveries(warehouse, fact, direct=True)
    warehouse.append(
        DELIVERED_ROWS,
        create_local_dataframe(
            warehouse.spark, [(batch, row_count)], DELIVERED_ROWS.ddl
        ),
        batch,
    )
    return (
        warehouse.read_batches(DELIVERED_ROWS, prior_batches)
        .agg(F.sum("row_count"))
        .first()[0]
        if prior_batches
        else 0
    )


def _get_stored_deliveries(warehouse: Warehouse, fact: Table, direct: bool) -> set[str]:
    unified_batches = [
        batch.removesuffix(_DIRECT_SUFFIX) if direct else batch
        for batch in warehouse.batches(FACT_UNIFIED)
    ]
    fact_batches = [
        batch_of(fact, name) for name in warehouse.batches(warehouse.current(fact))
    ]
    return {
        batch
        for batch in unified_batches + fact_batches
        if batch.startswith(batch_of(fact, ""))
    }


def _with_digests(files: Files, rows: list[Row]) -> list[Row]:
    if not rows:
        return []
    digest_rows = (
        listed_files(files.listing.sparkSession, files.root, rows).digests().collect()
    )
    digests = {(folder, name): digest for folder, name, digest in digest_rows}
    return [
        Row(**row.asDict(), digest=digests.get((row.folder, row.file_name), "0"))
        for row in rows
    ]


def _file_identity(file: Row) -> tuple[str, str, str]:
    return file.folder, file.file_name, file.digest


def _filter_new_files(
    loaded_df: DataFrame, candidates: list[Row], reload_changed: bool
) -> list[Row]:
    """Return the candidates that have not been loaded with the same relative path and digest."""
    candidates_df = create_local_dataframe(
        loaded_df.sparkSession, candidates, DELIVERED_FILES.ddl
    )
    # Files that were empty contributed no rows, so they do not count as loaded.
    loaded_paths_df = (
        loaded_df.where(col("size_bytes") > 0)
        .select("path", lit(True).alias("was_loaded"))
        .distinct()
    )
    unmatched_df = candidates_df.join(
        loaded_df, [*FILE_KEY, "digest"], "left_anti"
    ).join(loaded_paths_df, "path", "left")
    was_loaded = dict(unmatched_df.select("path", "was_loaded").collect())
    if not reload_changed and (
        changed_paths := sorted(filter(was_loaded.get, was_loaded))
    ):
        raise ValueError(
            f"{len(changed_paths)} files have changed since they were loaded, such as {changed_paths[0]}"
        )
    return [file for file in candidates if file.path in was_loaded]


def _find_resumable_delivery(
    warehouse: Warehouse, batches: list[str], new_files: list[Row]
) -> tuple[str | None, list[Row]]:
    """Return the batch name and files of the first resumable delivery, or ``(None, new_files)`` if there is none.

    A delivery whose files have since been modified or removed is skipped, unless some files remain unchanged
    and it already has rows in the unified table.
    """
    for batch in batches:
        recorded_ids = set(
            map(
                _file_identity,
                warehouse.read_batches(DELIVERED_FILES, [batch]).collect(),
            )
        )
        matched_files = [
            file for file in new_files if _file_identity(file) in recorded_ids
        ]
        if (
            len(matched_files) == len(recorded_ids)
            or matched_files
            and batch + _DIRECT_SUFFIX in warehouse.batches(FACT_UNIFIED)
        ):
            return batch, matched_files
    return None, new_files


def _record_delivery(warehouse: Warehouse, files: list[Row], batch: str) -> None:
    warehouse.append(
        DELIVERED_FILES,
        create_local_dataframe(warehouse.spark, files, DELIVERED_FILES.ddl).coalesce(1),
        batch,
    )
