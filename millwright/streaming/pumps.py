"""Streaming jobs for the pump feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from millwright.feeds.pumps import is_failing, is_valid_reading
from millwright.functions.columns import is_true
from millwright.functions.numbers import finite
from millwright.landing.scans import PUMP_FILES, parse_pump_records
from millwright.operators.keyed import join_lookup
from millwright.session import run_concurrently
from millwright.sources.csv_records import (
    REJECTED_LINES_SCHEMA,
    get_valid_records,
    materialize_records,
    get_rejected_lines,
)
from millwright.sources.files import (
    FILE_KEY,
    LISTING_SCHEMA,
    Files,
    is_hidden_from_streams,
    list_files,
    watch_lines,
    with_line_order,
)
from millwright.sources.schemas import PUMP_MEASURES
from millwright.sources.stored import MergeOnReadTable, StoredTable
from millwright.streaming.job import MAX_BYTES_PER_BATCH, StreamJob

_DONE_SUFFIX = ".done"


class PumpFileIngest(StreamJob):
    """Ingests each pump CSV file in a landing directory exactly once and quarantines rejected lines.

    Spark's file source ignores names that start with '.' or '_'. The job scans for these hidden files at
    startup and, when running with a trigger interval, after every micro-batch.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        measures_ddl = ", ".join(f"{name} double" for name in PUMP_MEASURES)
        self.quarantine = StoredTable(
            spark, f"{location}/quarantine", REJECTED_LINES_SCHEMA
        )
        self._readings = StoredTable(
            spark,
            f"{location}/readings",
            f"folder string, pump_id bigint, {measures_ddl}, is_failing boolean",
        )
        self._swept = StoredTable(spark, f"{location}/swept", LISTING_SCHEMA)
        self._root: str | None = None
        self._keeps_running = False

    def watch(
        self, root: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> list[DataFrame]:
        """Stream lines from the pump files in a landing directory. Files must be written atomically."""
        self._root = root
        return [watch_lines(self.spark, root, PUMP_FILES, max_bytes_per_batch)]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        self._keeps_running = bool(every)
        self._sweep()
        return super().start(*streams, every=every)

    def appended_tables(self) -> list[StoredTable]:
        return [self.quarantine, self._readings]

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self._ingest(with_line_order(batch_df), batch)
        if self._keeps_running:
            self._sweep()

    def _sweep(self) -> None:
        """Ingest hidden files. Each scan is recorded, ingested and marked done, so an interrupted one resumes first."""
        while self._root:
            batches = list(self._swept.batches())
            if batches and not batches[-1].endswith(_DONE_SUFFIX):
                self._ingest(
                    Files(self._root, self._swept.read_batches(batches[-1:])).lines(),
                    batches[-1],
                )
                self._swept.append(
                    self._swept.read_batches([]), batches[-1] + _DONE_SUFFIX
                )
            hidden_files_df = list_files(self.spark, self._root, PUMP_FILES).where(
                is_hidden_from_streams()
            )
            new_files_df = hidden_files_df.join(
                self._swept.read(), list(FILE_KEY), "left_anti"
            )
            if new_files_df.isEmpty():
                return
            self._swept.append(new_files_df, f"sweep_{len(batches)}")

    def _ingest(self, lines_df: DataFrame, batch: str) -> None:
        records_df = materialize_records(
            parse_pump_records(lines_df),
            "pump_id",
            *PUMP_MEASURES,
            is_failing().alias("is_failing"),
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(get_rejected_lines(records_df), batch),
            lambda: self._readings.append(get_valid_records(records_df), batch),
        )

    def result(self) -> DataFrame:
        return self._readings.read()


class PumpStatus(StreamJob):
    """Tracks each pump's latest reading and current failure streak, regardless of arrival order.

    All readings up to a pump's last healthy reading are aggregated into one state row. Subsequent failing readings
    are kept as separate rows, because a late-arriving healthy reading may fall between any two of them.
    """

    feeds = ("pump_readings",)

    def __init__(self, spark: SparkSession, location: str, alert_streak: int = 3):
        super().__init__(spark, location)
        self._alert_streak = alert_streak
        self._state = MergeOnReadTable(
            spark,
            f"{location}/state",
            "pump_id bigint, line_no bigint, in_streak boolean, readings bigint, failing bigint, vibration double",
            self._fold,
        )

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.where(is_valid_reading()).select(
            "pump_id",
            "line_no",
            is_failing().alias("in_streak"),
            lit(1).alias("readings"),
            is_failing().cast("int").alias("failing"),
            finite("vibration").alias("vibration"),
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self._state.append(batch_df, batch)

    @staticmethod
    def _fold(state_df: DataFrame) -> DataFrame:
        last_healthy_df = (
            state_df.where(~col("in_streak"))
            .groupBy("pump_id")
            .agg(F.max("line_no").alias("last_healthy"))
        )
        streak_line_no = when(
            ~is_true(col("line_no") <= col("last_healthy")), col("line_no")
        )
        return (
            join_lookup(state_df, last_healthy_df, ["pump_id"])
            .groupBy("pump_id", streak_line_no.alias("own_row"))
            .agg(
                F.max("line_no").alias("line_no"),
                F.sum("readings").alias("readings"),
                F.sum("failing").alias("failing"),
                max_by("vibration", "line_no").alias("vibration"),
            )
            .withColumn("in_streak", col("own_row").isNotNull())
        )

    def result(self) -> DataFrame:
        streak_length = count_if("in_streak")
        return (
            self._state.read()
            .groupBy("pump_id")
            .agg(
                F.sum("readings").alias("reading_count"),
                F.sum("failing").alias("failing_count"),
                F.max("line_no").alias("last_line_no"),
                max_by("vibration", "line_no").alias("last_vibration"),
                streak_length.alias("failing_streak"),
                (streak_length >= self._alert_streak).alias("alert"),
            )
        )
