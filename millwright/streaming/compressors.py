"""Streaming jobs for the compressor feed. Each deduplicates readings no matter how late a duplicate arrives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from millwright.feeds.compressors import FEED, MAX_GAP_SECONDS, select_timestamped_rows
from millwright.feeds.feed import ACCEPTED
from millwright.feeds.incidents import get_incident_spans
from millwright.functions.numbers import integer_divide
from millwright.functions.times import from_epoch_second
from millwright.operators.intervals import join_covering_spans, assign_period_numbers
from millwright.operators.unions import union_by_name
from millwright.session import run_concurrently
from millwright.sources.schemas import input_schema
from millwright.sources.stored import (
    MergeOnReadTable,
    PartitionedTable,
    StoredTable,
    range_partition,
)
from millwright.streaming.job import StreamJob

# Shorter periods reduce the data scanned per batch but produce more files.
DAYS_PER_PARTITION = 30

_READINGS_PER_PARTITION = 10_000_000
_DAY = 24 * 3600
_WINDOW_SECONDS = 600
_SLIDE_SECONDS = 300


def _table_partitioned_by_reading_no(
    spark: SparkSession, path: str, schema: str
) -> PartitionedTable:
    """Partition by ``reading_no`` (arrival order), so a batch scans only the latest partition and any with duplicates."""
    return PartitionedTable(
        spark, path, schema, range_partition("reading_no", _READINGS_PER_PARTITION)
    )


def _period(epoch_second: Column, days: int) -> Column:
    return integer_divide(epoch_second, days * _DAY)


class CompressorIngest(StreamJob):
    """Stores deduplicated readings in the unified schema and quarantines rows with no timestamp in the calendar range."""

    feeds = ("compressor_readings",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.quarantine = StoredTable(
            spark, f"{location}/quarantine", f"reason string, {input_schema(FEED.name)}"
        )
        self._readings = _table_partitioned_by_reading_no(
            spark,
            f"{location}/readings",
            "reading_no bigint, compressor_id string, time_key bigint, source_system string, "
            "temperature_celsius double, pressure_bar double, current_amps double, label_binary int",
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumn("reason", FEED.outcome())

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        is_accepted = col("reason") == ACCEPTED
        facts_df = batch_df.where(is_accepted).withColumns(FEED.fact_columns())
        unified_df = FEED.unify(
            facts_df, keep=("reading_no", "compressor_id", "time_key")
        ).drop("failure_type")
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(batch_df.where(~is_accepted), batch_name),
            lambda: self._readings.append_unseen(unified_df, "reading_no", batch_name),
        )

    def result(self) -> DataFrame:
        return self._readings.read()


class CompressorWindows(StreamJob):
    """Aggregates readings over ten-minute sliding event-time windows, which late readings can still update."""

    feeds = ("compressor_readings",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._seen = _table_partitioned_by_reading_no(
            spark,
            f"{location}/readings",
            "reading_no bigint, compressor_id string, second bigint, "
            "motor_current double, oil_temperature double, reservoirs double",
        )
        self._windows = MergeOnReadTable(
            spark,
            f"{location}/windows",
            "compressor_id string, start_second bigint, reading_count bigint, current_sum double, "
            "current_count bigint, max_oil_temperature double, min_reservoirs double",
            self._combine,
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return select_timestamped_rows(
            raw_df, "motor_current", "oil_temperature", "reservoirs"
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        latest_start = col("second") - col("second") % _SLIDE_SECONDS
        window_starts = array(
            *[
                latest_start - offset
                for offset in range(0, _WINDOW_SECONDS, _SLIDE_SECONDS)
            ]
        )
        partial_aggs_df = self._seen.append_unseen(
            batch_df, "reading_no", batch_name
        ).select(
            "compressor_id",
            explode(window_starts).alias("start_second"),
            lit(1).alias("reading_count"),
            col("motor_current").alias("current_sum"),
            col("motor_current").isNotNull().cast("int").alias("current_count"),
            col("oil_temperature").alias("max_oil_temperature"),
            col("reservoirs").alias("min_reservoirs"),
        )
        self._windows.append(partial_aggs_df, batch_name)

    @staticmethod
    def _combine(partial_aggs_df: DataFrame) -> DataFrame:
        return partial_aggs_df.groupBy("compressor_id", "start_second").agg(
            *[
                F.sum(name).alias(name)
                for name in ("reading_count", "current_sum", "current_count")
            ],
            F.max("max_oil_temperature").alias("max_oil_temperature"),
            F.min("min_reservoirs").alias("min_reservoirs"),
        )

    def result(self) -> DataFrame:
        return self._windows.read().select(
            "compressor_id",
            from_epoch_second("start_second").alias("window_start"),
            "reading_count",
            try_divide("current_sum", "current_count").alias("mean_motor_current"),
            "max_oil_temperature",
            "min_reservoirs",
        )


class LowPressureAlarms(StreamJob):
    """Sessionizes low-pressure signals into alarms. A late signal can extend an alarm or merge two alarms."""

    feeds = ("compressor_readings",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._seen = _table_partitioned_by_reading_no(
            spark,
            f"{location}/signals",
            "reading_no bigint, compressor_id string, second bigint, tp3 double",
        )
        self._alarms = MergeOnReadTable(
            spark,
            f"{location}/alarms",
            "compressor_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "signal_count bigint, min_tp3 double",
            self._chain,
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return (
            select_timestamped_rows(raw_df, "tp3", "lps")
            .where(col("lps") != 0)
            .drop("lps")
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        signals_df = self._seen.append_unseen(batch_df, "reading_no", batch_name)
        event_time = from_epoch_second("second")
        intervals_df = signals_df.withColumns(
            {"started_at": event_time, "ended_at": event_time, "signal_count": lit(1)}
        )
        partial_alarms_df = self._combine(
            intervals_df.withColumnRenamed("tp3", "min_tp3"),
            integer_divide("second", MAX_GAP_SECONDS),
        )
        self._alarms.append(partial_alarms_df, batch_name)

    def _chain(self, intervals_df: DataFrame) -> DataFrame:
        sessionized_df = assign_period_numbers(
            intervals_df,
            ["compressor_id"],
            "started_at",
            "ended_at",
            gap_seconds=MAX_GAP_SECONDS,
        )
        return self._combine(sessionized_df, col("period_no"))

    @staticmethod
    def _combine(intervals_df: DataFrame, alarm_no: Column) -> DataFrame:
        return (
            intervals_df.groupBy("compressor_id", alarm_no.alias("alarm_no"))
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("signal_count").alias("signal_count"),
                F.min("min_tp3").alias("min_tp3"),
            )
            .drop("alarm_no")
        )

    def result(self) -> DataFrame:
        return self._alarms.read()


class IncidentMatches(StreamJob):
    """Joins a stream of readings to a stream of incident reports, regardless of which side arrives first."""

    feeds = ("compressor_readings", "compressor_incidents")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        days_per_partition: int = DAYS_PER_PARTITION,
    ):
        super().__init__(spark, location)
        self._days = days_per_partition
        self._readings = PartitionedTable(
            spark,
            f"{location}/readings",
            "reading_no bigint, compressor_id string, second bigint",
            _period(col("second"), days_per_partition),
        )
        self._reports = StoredTable(
            spark,
            f"{location}/reports",
            "line_no bigint, incident_id bigint, compressor_id string, start_second bigint, end_second bigint",
        )
        self._matches = StoredTable(
            spark,
            f"{location}/matches",
            "reading_no bigint, report_line_no bigint, incident_id bigint, compressor_id string, "
            "read_time timestamp_ntz",
        )

    def prepare(self, raw_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        return union_by_name(
            [
                select_timestamped_rows(raw_df),
                get_incident_spans(reports_df).select(*self._reports.schema.names),
            ]
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        is_reading = col("reading_no").isNotNull()
        readings_df = batch_df.where(is_reading).select(*self._readings.schema.names)
        reports_df = batch_df.where(~is_reading)
        new_readings_df, _, reading_partitions, report_partitions = run_concurrently(
            self.spark,
            lambda: self._readings.append_unseen(readings_df, "reading_no", batch_name),
            lambda: self._reports.append(reports_df, batch_name),
            lambda: self._readings.partitions_of(readings_df),
            lambda: reports_df.select(explode(self._periods_spanned()))
            .agg(collect_set("col"))
            .first()[0],
        )
        earlier_reports_df = self._reports.read_batches(
            self._reports.batches().keys() - {batch_name}
        )
        is_candidate = arrays_overlap(
            self._periods_spanned(),
            lit(sorted(reading_partitions)).cast("array<bigint>"),
        )
        # Unlike arrays_overlap, these bounds are pushed down to the scan, which skips report files outside the range.
        min_start, max_start = (
            agg_fn(reading_partitions, default=0) * self._days * _DAY
            for agg_fn in (min, max)
        )
        is_candidate &= (col("end_second") > min_start) & (
            col("start_second") < max_start + self._days * _DAY
        )
        # Each match is emitted in the batch where the later of its two rows arrives.
        match_dfs = [
            self._match(
                self._readings.read_partitions(report_partitions),
                self._reports.read_batches([batch_name]),
            ),
            self._match(new_readings_df, earlier_reports_df.where(is_candidate)),
        ]
        self._matches.append(union_by_name(match_dfs), batch_name)

    def _periods_spanned(self) -> Column:
        start = col("start_second")
        end = col("end_second")
        return when(
            start < end,
            sequence(_period(start, self._days), _period(end - 1, self._days)),
        )

    @staticmethod
    def _match(readings_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        joined_df = join_covering_spans(
            readings_df, reports_df, ["compressor_id"], col("second")
        )
        return joined_df.withColumns(
            {"report_line_no": col("line_no"), "read_time": from_epoch_second("second")}
        )

    def result(self) -> DataFrame:
        return self._matches.read()
