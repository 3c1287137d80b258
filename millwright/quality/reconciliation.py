"""Reconcile raw row counts before loading, using the same validation rules as the loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from millwright.feeds import ALL_FEEDS
from millwright.feeds.feed import Feed
from millwright.operators.unions import union_by_name
from millwright.sources.inputs import read_input


def count_outcomes(feed: Feed, df: DataFrame) -> DataFrame:
    """Return the row count and exact distinct equipment count for each outcome present in the data."""
    unit_counts_df = df.groupBy(
        feed.outcome().alias("outcome"), feed.unit_id().alias("unit_id")
    ).count()
    return (
        unit_counts_df.groupBy("outcome")
        .agg(
            F.sum("count").alias("row_count"), count("unit_id").alias("equipment_count")
        )
        .select(lit(feed.name).alias("feed"), "*")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of all four feeds by outcome: accepted, rejected (by reason) or outside the calendar."""
    return union_by_name(
        count_outcomes(feed, read_input(spark, data_dir, feed.name))
        for feed in ALL_FEEDS
    )
