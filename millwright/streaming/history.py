"""Streaming jobs for unified sensor readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, year

from millwright.analytics.coverage import compute_feature_coverage
from millwright.operators.keyed import latest
from millwright.scratch import checkpoint
from millwright.sources.stored import CopyOnWriteTable
from millwright.streaming.job import StreamJob


class SourceSummary(StreamJob):
    """Maintains the feature coverage and failure rate report per source and ingestion date.

    The state is only a few counters per source and date, so it fits in Spark's state store without a watermark.
    """

    feeds = ("sensor_history",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._report = CopyOnWriteTable(
            spark,
            f"{location}/report",
            "source_system string, ingest_date date, row_count bigint, "
            "has_temp bigint, has_pressure bigint, has_rpm bigint, failure_rate double",
            coalesce(year("ingest_date"), lit(0)),
        )

    def prepare(self, unified_df: DataFrame) -> DataFrame:
        return compute_feature_coverage(
            unified_df, col("ingested_at").cast("date").alias("ingest_date")
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        # Spark commits its state only when the batch is evaluated, so materialize it even if it is already stored.
        updates_df = checkpoint(batch_df)
        # Counts only increase, so the upsert treats the version with the highest row_count as the latest.
        self._report.merge(
            updates_df,
            batch_name,
            partial(latest, keys=["source_system", "ingest_date"], order=["row_count"]),
        )

    def result(self) -> DataFrame:
        return self._report.read()
