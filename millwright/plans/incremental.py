"""Jobs that update a stored table incrementally: chunked loads, insert-if-absent, upserts and backfills."""

import logging
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_add,
)

from millwright.feeds import compressors
from millwright.feeds.incidents import get_incident_spans, with_incident
from millwright.functions.columns import is_true, alias_columns
from millwright.functions.times import from_epoch_second, month_key
from millwright.operators.batches import split_into_ranges
from millwright.operators.keyed import get_first_per_key, latest
from millwright.scratch import new_scratch_path
from millwright.sources.inputs import read_input
from millwright.sources.schemas import COMPRESSOR_ANALOG, MACHINE_MEASURES
from millwright.sources.stored import CopyOnWriteTable, StoredTable, range_partition

log = logging.getLogger(__name__)

_CHUNK_PREFIX = "through_"
_INITIAL_LABELS_BATCH = "readings"
_INCIDENTS_PER_PARTITION = 100_000


def append_in_chunks(
    table: StoredTable,
    rows: DataFrame,
    order: str,
    chunks: int,
    stop_after: int | None = None,
) -> int:
    """Append the rows above the table's high-water mark in ascending ranges of ``order``, and return the row count.

    Each chunk is named after its upper bound, so a restart resumes from there, even with a different chunk count.
    ``stop_after`` limits the number of chunks written, for example to fit a maintenance window.
    """
    high_water_mark = max(
        (int(batch.removeprefix(_CHUNK_PREFIX)) for batch in table.batches()),
        default=None,
    )
    remaining = (
        rows if high_water_mark is None else rows.where(col(order) > high_water_mark)
    )
    written_count = 0
    for upper_bound, chunk in islice(
        split_into_ranges(remaining, order, chunks).items(), stop_after
    ):
        written_count += table.append(chunk, f"{_CHUNK_PREFIX}{upper_bound}")
        log.info("Stored %d rows, through %s %d", written_count, order, upper_bound)
    return written_count


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Interrupt, resume and rerun a chunked load of the compressor feed, and return counts per compressor and hour."""
    accepted = read_input(spark, data_dir, "compressor_readings").where(
        compressors.FEED.is_accepted()
    )
    facts = accepted.select(
        "reading_no", "compressor_id", *alias_columns(compressors.FEED.fact_columns())
    )
    table = StoredTable(
        spark, location or new_scratch_path(spark, "compressor-facts"), facts.schema
    )
    load = partial(append_in_chunks, table, facts, "reading_no", chunks=2)
    load(stop_after=1)
    load()
    log.info("A run after the load had finished added %d rows", load())
    return (
        table.read()
        .groupBy("compressor_id", "time_key")
        .agg(
            count("*").alias("row_count"),
            count_distinct("reading_no").alias("distinct_readings"),
            F.min("reading_no").alias("first_reading_no"),
            F.max("reading_no").alias("last_reading_no"),
        )
    )


def insert_new(
    table: StoredTable, rows: DataFrame, key: str, order: str
) -> tuple[int, int]:
    """Insert the first row for each non-null key not yet in the table, and return the inserted and ignored counts."""
    input_count, min_key, max_key = rows.agg(count("*"), F.min(key), F.max(key)).first()
    # The range filter is pushed down to the table scan, so a batch of new keys skips the files holding older ones.
    stored_keys = (
        table.read().select(key).where(col(key).between(lit(min_key), lit(max_key)))
    )
    new_rows = get_first_per_key(rows.where(col(key).isNotNull()), [key], [order]).join(
        stored_keys, key, "left_anti"
    )
    inserted_count = table.append(new_rows, f"insert_{len(table.batches()) + 1}")
    log.info(
        "Inserted %d rows and ignored %d", inserted_count, input_count - inserted_count
    )
    return inserted_count, input_count - inserted_count


def insert_new_cycles(
    spark: SparkSession, data_dir: str, location: str | None = None, batches: int = 2
) -> DataFrame:
    """Insert machine cycles in batches and replay the last batch, skipping any ``udi`` that is already stored."""
    cycles = read_input(spark, data_dir, "machine_cycles").select(
        "udi",
        "line_no",
        "product_id",
        "product_type",
        *MACHINE_MEASURES,
        "machine_failure",
    )
    table = StoredTable(
        spark, location or new_scratch_path(spark, "cycles"), cycles.schema
    )
    batch_dfs = list(split_into_ranges(cycles, "line_no", batches).values())
    for batch_df in batch_dfs + batch_dfs[-1:]:
        insert_new(table, batch_df, "udi", "line_no")
    return table.read()


def upsert_reports(table: CopyOnWriteTable, reports: DataFrame) -> None:
    """Upsert reports, keeping each incident's latest version by ``reported_at`` regardless of arrival order."""
    get_latest_versions = partial(
        latest, keys=["incident_id"], order=["reported_at", "line_no"]
    )
    table.merge(reports, f"upsert_{len(table.batches()) + 1}", get_latest_versions)


def upsert_incident_reports(
    spark: SparkSession, data_dir: str, location: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert incident reports in batches, keeping the latest despite late, duplicate or out-of-order revisions."""
    reports = read_input(spark, data_dir, "compressor_incidents")
    reports = reports.select("incident_id", *reports.drop("incident_id").columns)
    partition_expr = range_partition("incident_id", _INCIDENTS_PER_PARTITION)
    table = CopyOnWriteTable(
        spark,
        location or new_scratch_path(spark, "incidents"),
        reports.schema,
        partition_expr,
    )
    for batch_df in split_into_ranges(reports, "line_no", batches).values():
        upsert_reports(table, batch_df)
    return table.read()


def store_labelled_readings(
    location: str, readings: DataFrame, reports: DataFrame
) -> CopyOnWriteTable:
    """Write readings partitioned by month, with ``label_status`` derived from the incident reports."""
    labelled = with_incident(readings, reports)
    labelled = labelled.withColumn(
        "label_status", compressors.label_status(col("incident_id").isNotNull())
    )
    labelled = labelled.drop("incident_id")
    table = CopyOnWriteTable(
        readings.sparkSession,
        location,
        labelled.schema,
        month_key(from_epoch_second("second")),
    )
    table.append(labelled, _INITIAL_LABELS_BATCH)
    return table


def backfill_labels(table: CopyOnWriteTable, reports: DataFrame) -> set[int]:
    """Backfill failure labels from additional reports, and return the month partitions that were rewritten.

    Only partitions that overlap the reported incidents are read, and only those with label changes are written.
    """
    first_day, last_day = (
        from_epoch_second(column).cast("date")
        for column in ("start_second", "end_second")
    )
    days = (
        get_incident_spans(reports)
        .where(first_day <= last_day)
        .select(explode(sequence(first_day, last_day)))
    )
    months = set(days.agg(collect_set(month_key("col"))).first()[0])

    in_incident = col("incident_id").isNotNull()
    is_failure = col("label_status") == "failure"
    changed = table.partitions_of(
        with_incident(table.read_partitions(months), reports).where(
            in_incident & ~is_failure
        )
    )
    if changed:
        joined = with_incident(table.read_partitions(changed), reports)
        relabelled = joined.withColumn(
            "label_status", compressors.label_status(in_incident | is_failure)
        )
        table.append(relabelled, f"backfill_{len(table.batches())}")
    log.info(
        "The reports reach %d months and change labels in %d", len(months), len(changed)
    )
    return changed


def relabel_late_incidents(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Label readings from on-time reports, backfill from the rest, and compare daily failure counts before and after.

    A report is on time if it was filed no later than one hour after the incident ended.
    """
    readings = compressors.get_distinct_readings(
        read_input(spark, data_dir, "compressor_readings"), *COMPRESSOR_ANALOG
    )
    reports = read_input(spark, data_dir, "compressor_incidents")
    on_time = is_true(
        col("reported_at") <= timestamp_add("HOUR", lit(1), col("ended_at"))
    )
    table = store_labelled_readings(
        location or new_scratch_path(spark, "labelled"),
        readings,
        reports.where(on_time),
    )
    before_df = table.read_batches([_INITIAL_LABELS_BATCH]).withColumn(
        "is_after", lit(False)
    )
    backfill_labels(table, reports.where(~on_time))
    after_df = table.read().withColumn("is_after", lit(True))

    is_after = col("is_after")
    is_failure = col("label_status") == "failure"
    return (
        before_df.unionByName(after_df)
        .groupBy(
            "compressor_id",
            from_epoch_second("second").cast("date").alias("reading_date"),
        )
        .agg(
            count_if(is_after).alias("reading_count"),
            count_if(is_failure & ~is_after).alias("failures_before"),
            count_if(is_failure & is_after).alias("failures_after"),
        )
    )
