"""Base class for streaming jobs.

A watermark would drop late rows, and without one Spark's state store retains every key indefinitely. Jobs with
unbounded key cardinality therefore keep their state in tables, and each micro-batch appends only its own changes.
Changes are merged on read, with tiered compaction as they accumulate. Writes are keyed by micro-batch ID, so they
are idempotent when Spark replays a batch after a restart.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwright.sources.files import stream_options
from millwright.sources.folders import literal_path
from millwright.sources.schemas import input_schema
from millwright.sources.stored import CopyOnWriteTable, StoredTable

MAX_BYTES_PER_BATCH = 64 * 1024**3


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``location``.

    Compaction is tiered: every ``compact_after`` batches in a tier are rewritten as one batch in the next tier.
    """

    # Names of the input tables that the job reads as streams.
    feeds: tuple[str, ...] = ()
    output_mode = "append"
    compact_after = 16

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def watch(
        self, *input_dirs: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> list[DataFrame]:
        """Return a Parquet file stream for each feed's input directory. Files must be written atomically."""
        options = {**stream_options(max_bytes_per_batch), "recursiveFileLookup": "true"}
        return [
            self.spark.readStream.schema(input_schema(feed))
            .options(**options)
            .parquet(literal_path(input_dir))
            for feed, input_dir in zip(self.feeds, input_dirs, strict=True)
        ]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint, using ``every`` as the trigger interval (e.g. '1 minute').

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self._apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *input_dirs: str) -> DataFrame:
        """Process all files added to the input directories since the last run, then stop and return the result."""
        self.start(*self.watch(*input_dirs)).awaitTermination()
        return self.result()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = f"batch_{batch_id}"
        # Spark replays only the current micro-batch, so compaction can safely discard earlier batch names.
        for table in self.appended_tables():
            if batch not in table.batches():
                table.compact(self.compact_after)
        self.store(batch_df, batch)

    def appended_tables(self) -> list[StoredTable]:
        """Return the tables to which the job appends one batch per micro-batch."""
        tables = [
            value for value in vars(self).values() if isinstance(value, StoredTable)
        ]
        return [table for table in tables if not isinstance(table, CopyOnWriteTable)]

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming query plan."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Write one prepared micro-batch to the tables. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from storage."""
