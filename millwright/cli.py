"""Command-line interface."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millwright.analytics.coverage import compute_feature_coverage
from millwright.feeds.trucks import BAG_SIZE
from millwright.jobs import JOBS, JOBS_BY_TOPIC
from millwright.landing import profiles
from millwright.plans.consolidation import consolidate
from millwright.plans.csv_loads import FEEDS, CsvSources, load_csv
from millwright.plans.exports import BATCH_SIZE, STAR, export_table, publish
from millwright.plans.migration import migrate_legacy_warehouse
from millwright.plans.retrieval import FactFilter, filter_facts, measure_filter
from millwright.plans.table_loads import load_tables
from millwright.plans.verification import (
    calendar_coverage,
    calendar_sample,
    log_calendar,
    table_row_counts,
    verification_report,
)
from millwright.quality.constraints import count_violations
from millwright.session import build_session
from millwright.sources.database import Database
from millwright.sources.files import Files, read_lines
from millwright.sources.inputs import read_input, create_local_dataframe
from millwright.sources.schemas import TRUCK_SENSORS
from millwright.streaming import STREAM_JOBS
from millwright.warehouse.schema import (
    DIMENSIONS,
    FACT_FLEET_EVENTS,
    FACT_UNIFIED,
    SOURCE_FACTS,
)
from millwright.warehouse.star import create_star, seed_equipment
from millwright.warehouse.store import DEFAULT_NAMESPACE, Warehouse

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_LINE_REPORTS = {
    "types": profiles.column_types,
    "drift": profiles.header_changes,
}
_PREVIEW_RECORD_COUNT = 3
_EXPORTABLE_TABLES = {
    table.name: table
    for table in (*DIMENSIONS, *SOURCE_FACTS, FACT_FLEET_EVENTS, FACT_UNIFIED)
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, show or write its result, and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    spark = spark or build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        result = options.command(spark, options)
    except ExceptionGroup as load_errors:
        log.error("%s", load_errors.message, exc_info=True)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=80)
    return 0


def _list_jobs() -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:32}{job.__doc__.splitlines()[0]}")


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace)


def _create(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create the star schema and populate its dimensions."""
    registry = (
        read_input(spark, options.registry, "equipment_registry")
        if options.registry
        else None
    )
    warehouse = create_star(_get_warehouse(spark, options), registry)
    seed_equipment(warehouse)
    return table_row_counts(warehouse)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the new files of all four feeds from Parquet tables."""
    warehouse = _get_warehouse(spark, options)
    load_tables(warehouse, options.input, reload_changed=options.reload_changed)
    return verification_report(warehouse)


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load new CSV files. If a required feed has no matching file, fail after loading the other feeds."""
    paths = {feed: getattr(options, feed) or options.landing for feed in FEEDS}
    sources = CsvSources(
        **paths,
        machine_files=options.machine_files,
        compressor_files=options.compressor_files,
        pump_files=options.pump_files,
        compressor_id=options.compressor_id,
        truck_split=options.truck_split,
        truck_sensors=TRUCK_SENSORS[: options.truck_sensors],
        legacy_labels=options.legacy_labels,
        reload_changed=options.reload_changed,
    )
    warehouse = _get_warehouse(spark, options)
    load_csv(
        warehouse,
        sources,
        required=[feed for feed in FEEDS if feed not in options.optional],
    )
    return verification_report(warehouse)


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Consolidate the source facts into the unified feature table and report feature coverage."""
    warehouse = _get_warehouse(spark, options)
    consolidate(warehouse, options.drop_sources)
    return compute_feature_coverage(warehouse.read(FACT_UNIFIED))


def _verify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report table sizes, equipment per source and calendar coverage."""
    warehouse = _get_warehouse(spark, options)
    log_calendar(warehouse)
    return verification_report(warehouse)


def _calendar(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the calendar's size with its first and last hour, or a sample of its rows."""
    warehouse = _get_warehouse(spark, options)
    return (
        calendar_sample(warehouse, options.sample)
        if options.sample
        else calendar_coverage(warehouse)
    )


def _get_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    properties = {
        name: str(value)
        for name, value in tomllib.loads(options.connection.read_text()).items()
    }
    return Database(spark, properties.pop("url"), properties, options.connections)


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export a table's new rows to a relational database and report the target's row count."""
    database = _get_database(spark, options)
    exported = export_table(
        _get_warehouse(spark, options),
        _EXPORTABLE_TABLES[options.table],
        database,
        options.target,
    )
    return exported.selectExpr("count(*) AS rows_in_database")


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the star schema with its keys to a relational database, and fail if any rows are missing."""
    tables = [_EXPORTABLE_TABLES[name] for name in options.tables]
    row_counts = publish(
        _get_warehouse(spark, options),
        _get_database(spark, options),
        tables,
        options.batch_size,
    )
    return create_local_dataframe(
        spark, list(row_counts.items()), "table_name string, row_count bigint"
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Migrate the legacy registry and sensor history to a new warehouse, and count the facts per outcome."""
    return (
        migrate_legacy_warehouse(spark, options.input, _get_warehouse(spark, options))
        .groupBy("outcome")
        .count()
    )


def _facts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Filter facts by source, time, equipment and label, and log how much of the table is scanned."""
    warehouse = _get_warehouse(spark, options)
    table = _EXPORTABLE_TABLES[options.table]
    fact_filter = FactFilter(
        options.source,
        options.first_hour,
        options.last_hour,
        options.equipment,
        options.failed,
    )
    log.info("%s", measure_filter(warehouse, table, fact_filter))
    return filter_facts(warehouse, table, fact_filter)


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the rows that violate a constraint."""
    return count_violations(_get_warehouse(spark, options))


def _reset(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Truncate all tables."""
    warehouse = _get_warehouse(spark, options)
    warehouse.reset(options.drop_namespace)
    return table_row_counts(warehouse)


def _unused(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the folders whose Parquet files are no longer needed. Nothing is removed."""
    return create_local_dataframe(
        spark,
        [(folder,) for folder in _get_warehouse(spark, options).unused_folders()],
        "folder string",
    )


def _profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile the CSV files under a folder."""
    if options.report in _LINE_REPORTS:
        return _LINE_REPORTS[options.report](read_lines(spark, options.folder, "*.csv"))
    if options.report == "preview":
        head_lines = Files.under(spark, options.folder, "*.csv").heads(
            _PREVIEW_RECORD_COUNT + 1
        )
        return profiles.build_file_previews(head_lines, _PREVIEW_RECORD_COUNT)
    if options.report == "manifest":
        return profiles.build_manifest(spark, options.folder)
    return profiles.profile_folder(spark, options.folder, options.expect)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the batch jobs that 'jobs' lists."""
    return JOBS[options.job](spark, options.input)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job, resuming from its checkpoint."""
    job = STREAM_JOBS[options.job](spark, options.state)
    job.start(*job.watch(*options.inbox), every=options.every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millwright", description="A predictive-maintenance warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="List the batch jobs.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, requires_warehouse: bool = True
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="how many rows to show without --output",
        )
        if requires_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's folder"
            )
            subparser.add_argument(
                "--namespace", default=DEFAULT_NAMESPACE, help="its name in the catalog"
            )
        return subparser.add_argument

    add_option = add_command("create", _create)
    add_option(
        "--registry", help="a folder with equipment_registry.parquet to take over"
    )
    add_option = add_command("load", _load)
    add_option("--input", required=True, help="the folder of the input tables")
    add_option(
        "--reload-changed",
        action="store_true",
        help="load changed files once more instead of refusing them",
    )
    add_option = add_command("load-csv", _load_csv)
    add_option(
        "--reload-changed",
        action="store_true",
        help="load changed files once more instead of refusing them",
    )
    add_option(
        "--landing",
        help="a folder to search for every feed that has no path of its own",
    )
    for feed in ("machines", "compressors", "pumps"):
        add_option(f"--{feed}", help="a file or a folder")
        default_pattern = getattr(CsvSources, f"{feed[:-1]}_files")
        add_option(
            f"--{feed[:-1]}-files",
            default=default_pattern,
            metavar="PATTERN",
            help=f"their names in a folder ({default_pattern})",
        )
    add_option(
        "--optional",
        nargs="+",
        default=[],
        choices=FEEDS,
        help="feeds that need not have any file",
    )
    add_option("--trucks", help="a folder of readout, repair and label files")
    add_option(
        "--compressor-id",
        default=CsvSources.compressor_id,
        help="the unit that the compressor files come from",
    )
    add_option(
        "--truck-split",
        default=CsvSources.truck_split,
        help="load only this split's readouts",
    )
    add_option(
        "--truck-sensors",
        type=int,
        default=BAG_SIZE,
        help="how many of the sensors to keep",
    )
    add_option(
        "--legacy-labels", action="store_true", help="label trucks as earlier loads did"
    )
    add_option = add_command("consolidate", _consolidate)
    add_option(
        "--drop-sources",
        action="store_true",
        help="drop the source facts once all are accounted for",
    )
    add_command("verify", _verify)
    add_option = add_command("calendar", _calendar)
    add_option(
        "--sample",
        type=int,
        metavar="HOURS",
        help="show this many of the first hours instead",
    )
    add_export_option = add_command("export", _export)
    add_publish_option = add_command("publish", _publish)
    add_export_option("table", choices=_EXPORTABLE_TABLES)
    add_export_option(
        "--target", help="the table's name in the database, if it differs"
    )
    add_publish_option(
        "--tables",
        nargs="+",
        choices=_EXPORTABLE_TABLES,
        default=[table.name for table in STAR],
    )
    add_publish_option(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="how many rows to send at once",
    )
    for add_option in (add_export_option, add_publish_option):
        add_option(
            "--connection",
            required=True,
            type=Path,
            help="a TOML file with the JDBC 'url' and its properties",
        )
        add_option(
            "--connections",
            type=int,
            default=Database.max_connections,
            help="how many to open at once",
        )
    add_option = add_command("migrate", _migrate)
    add_option(
        "--input",
        required=True,
        help="the folder of equipment_registry.parquet and sensor_history.parquet",
    )
    add_option = add_command("facts", _facts)
    add_option(
        "table",
        choices=[name for name, table in _EXPORTABLE_TABLES.items() if table.failure],
    )
    add_option("--source", help="the source system")
    add_option("--first-hour", type=int, metavar="yyyyMMddHH")
    add_option("--last-hour", type=int, metavar="yyyyMMddHH")
    add_option("--equipment", type=int, metavar="KEY")
    add_option(
        "--failed",
        action=argparse.BooleanOptionalAction,
        help="only failures, or only other facts",
    )
    add_command("audit", _audit)
    add_option = add_command("reset", _reset)
    add_option(
        "--drop-namespace",
        action="store_true",
        help="drop the tables and the namespace instead",
    )
    add_command("unused", _unused)
    add_option = add_command("profile", _profile, requires_warehouse=False)
    add_option("folder")
    add_option(
        "--report",
        choices=["files", "manifest", "preview", *_LINE_REPORTS],
        default="files",
    )
    add_option(
        "--expect",
        action="append",
        default=[],
        metavar="PATH",
        help="report this file if it is missing",
    )
    add_option = add_command("run", _run, requires_warehouse=False)
    add_option("job", choices=JOBS, metavar="JOB")
    add_option("--input", required=True, help="the folder of the input tables")
    add_option = add_command("stream", _stream, requires_warehouse=False)
    add_option("job", choices=STREAM_JOBS)
    add_option(
        "--inbox",
        required=True,
        nargs="+",
        help="the folder to watch; for incident-matches, two",
    )
    add_option(
        "--state", required=True, help="the folder of the job's checkpoint and tables"
    )
    add_option(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )
    return parser
