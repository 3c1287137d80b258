"""Load the feeds from CSV files, matching columns by header name.

Each load ingests only new files, ordered by folder and file name. Malformed lines are quarantined with a
reference to their source file.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millwright.feeds.trucks import BAG_SENSORS, CSV_COLUMNS, READOUT_FILE_SUFFIX
from millwright.landing.labels import first_label_files
from millwright.landing.profiles import is_label_file
from millwright.landing.scans import (
    COMPRESSOR_FILES,
    MACHINE_FILES,
    PUMP_FILES,
    split_of_readout_file,
)
from millwright.plans.loading import (
    CompressorLoad,
    Load,
    LoadReport,
    MachineLoad,
    PumpLoad,
    TruckLoad,
    run_loads,
)
from millwright.session import run_concurrently
from millwright.sources.csv_records import (
    CsvColumn,
    get_valid_records,
    read_file_records,
    materialize_records,
    get_rejected_lines,
)
from millwright.sources.files import LATIN_1, UTF_8, Files, name_matches
from millwright.sources.folders import Folder
from millwright.warehouse.deliveries import Delivery, batch_of, next_delivery
from millwright.warehouse.equipment import COMPRESSOR, FIXED_UNITS
from millwright.warehouse.quarantine import quarantine_lines
from millwright.warehouse.star import create_star
from millwright.warehouse.store import Warehouse

log = logging.getLogger(__name__)

FEEDS = ("machines", "trucks", "compressors", "pumps")
REPAIR_FILES = "train_tte.csv"


@dataclass(frozen=True)
class CsvSources:
    """Source paths and options per feed. A path is a file, or a folder to search using the feed's pattern."""

    machines: str | None = None
    # Must be a folder. Repairs and labels are read from files in the same folder as the readouts.
    trucks: str | None = None
    compressors: str | None = None
    pumps: str | None = None
    machine_files: str = MACHINE_FILES
    compressor_files: str = COMPRESSOR_FILES
    pump_files: str = PUMP_FILES
    # Compressor files do not include a unit id.
    compressor_id: str = FIXED_UNITS[COMPRESSOR]
    # The data split to load readouts for; '*' loads all splits.
    truck_split: str = "*"
    truck_sensors: Sequence[str] = BAG_SENSORS
    legacy_labels: bool = False
    # Whether to reload a previously loaded file whose content has changed, instead of rejecting it.
    reload_changed: bool = False

    @classmethod
    def under(cls, root: str) -> "CsvSources":
        """Configure all four feeds to search one landing folder recursively."""
        return cls(root, root, root, root)

    def pattern(self, spark: SparkSession, feed: str) -> str:
        """Return the glob pattern for a feed's file names."""
        patterns = (
            self.machine_files,
            self.truck_split + READOUT_FILE_SUFFIX,
            self.compressor_files,
            self.pump_files,
        )
        return (
            "*"
            if Folder(spark, getattr(self, feed)).is_file()
            else patterns[FEEDS.index(feed)]
        )


def load_csv(
    warehouse: Warehouse, sources: CsvSources, required: Sequence[str] = ()
) -> list[LoadReport]:
    """Load every feed with a configured path, creating the warehouse if it does not exist.

    If a feed's pattern matches no files, log a warning, or raise ``FileNotFoundError`` if the feed is ``required``.
    """
    spark = warehouse.spark
    paths = {feed: getattr(sources, feed) for feed in FEEDS if getattr(sources, feed)}
    roots = [root for root in set(paths.values()) if Folder(spark, root).contains(".")]
    _, *listings = run_concurrently(
        spark,
        partial(create_star, warehouse),
        *[partial(Files.under, spark, r) for r in roots],
    )
    files_by_root = {files.root: files for files in listings}

    def build_next_load(feed: str) -> Load | None:
        if paths[feed] not in files_by_root:
            raise FileNotFoundError(paths[feed])
        pattern = sources.pattern(spark, feed)
        files = files_by_root[paths[feed]].where(name_matches(pattern))
        load_cls = (MachineLoad, TruckLoad, CompressorLoad, PumpLoad)[FEEDS.index(feed)]
        if delivery := next_delivery(
            warehouse, load_cls.feed.fact, files, sources.reload_changed
        ):
            if load_cls is TruckLoad:
                return _build_truck_load(
                    warehouse, sources, delivery, files_by_root[paths[feed]]
                )
            return _build_plain_load(warehouse, sources, delivery, load_cls)
        if files.listing.isEmpty():
            message = (
                f"No file under {paths[feed]} matches {pattern}, the pattern for {feed}"
            )
            if feed in required:
                raise FileNotFoundError(message)
            log.warning(message)
        return None

    return run_loads(
        warehouse, {feed: partial(build_next_load, feed) for feed in paths}
    )


def _build_plain_load(
    warehouse: Warehouse, sources: CsvSources, delivery: Delivery, load_cls: type[Load]
) -> Load:
    batch = batch_of(load_cls.feed.fact, delivery.name)
    records, bad_lines = _parse_files(
        warehouse, delivery.files, load_cls.feed.csv_columns, UTF_8, f"{batch}.lines"
    )
    records = records.select(
        col("line_no").alias(load_cls.feed.order), *load_cls.feed.csv_columns
    )
    unit = sources.compressor_id if load_cls is CompressorLoad else None
    return load_cls(
        warehouse,
        records,
        delivery.name,
        unit=unit,
        bad_lines=bad_lines,
        is_last=delivery.is_last,
    )


def _build_truck_load(
    warehouse: Warehouse, sources: CsvSources, delivery: Delivery, all_files: Files
) -> Load:
    batch = batch_of(TruckLoad.feed.fact, delivery.name)
    split = lit("test") if sources.legacy_labels else split_of_readout_file()
    required_splits = delivery.files.listing.select("folder", split.alias("data_split"))

    def read_outcomes(candidates: DataFrame, outcome_col: str) -> DataFrame:
        """Read the candidate files that match this delivery's folders and splits and contain ``outcome_col``."""
        matched_files = candidates.join(
            required_splits, ["folder", "data_split"], "left_semi"
        )
        columns = {
            "vehicle_id": CSV_COLUMNS["vehicle_id"],
            outcome_col: CsvColumn(outcome_col),
        }
        files = replace(all_files, listing=matched_files.drop("data_split").distinct())
        records, _ = _parse_files(
            warehouse, files, columns, LATIN_1, f"{batch}.{outcome_col}"
        )
        return records.where("has_all_columns").join(
            matched_files, ["folder", "file_name"]
        )

    columns = {
        name: CSV_COLUMNS[name]
        for name in ("vehicle_id", "time_step", *sources.truck_sensors)
    }
    repair_files = all_files.listing.where(col("file_name") == REPAIR_FILES).withColumn(
        "data_split", lit("train")
    )
    (readouts, bad_lines), repairs, labels = run_concurrently(
        warehouse.spark,
        partial(
            _parse_files, warehouse, delivery.files, columns, LATIN_1, f"{batch}.lines"
        ),
        partial(read_outcomes, repair_files, "in_study_repair"),
        partial(
            read_outcomes,
            first_label_files(all_files.listing.where(is_label_file())),
            "class_label",
        ),
    )
    return TruckLoad(
        warehouse,
        readouts.select(
            "line_no", "folder", split_of_readout_file().alias("data_split"), *columns
        ),
        delivery.name,
        repairs,
        labels,
        sources.truck_sensors,
        sources.legacy_labels,
        within=["folder"],
        bad_lines=bad_lines,
        is_last=delivery.is_last,
    )


def _parse_files(
    warehouse: Warehouse,
    files: Files,
    columns: Mapping[str, CsvColumn],
    encoding: str,
    batch: str,
) -> tuple[DataFrame, int]:
    """Return the files' valid records and the number of malformed lines, which are quarantined under ``batch``."""
    records = materialize_records(
        read_file_records(files, columns, encoding),
        "line_no",
        "has_all_columns",
        *columns,
    )
    return get_valid_records(records), quarantine_lines(
        warehouse, get_rejected_lines(records), batch
    )
