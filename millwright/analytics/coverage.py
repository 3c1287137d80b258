"""Post-load summary of row counts, feature coverage and failure rate per source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from millwright.feeds.feed import Feed
from millwright.feeds.history import UNIFIED_FEEDS
from millwright.functions.numbers import finite
from millwright.operators.unions import union_by_name
from millwright.sources.inputs import read_input


def compute_feature_coverage(
    readings: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Compute row count, shared-feature coverage and failure rate per source for batch or streaming unified readings."""
    return readings.groupBy("source_system", *extra_group_cols).agg(
        count("*").alias("row_count"),
        count(finite("temperature_celsius")).alias("has_temp"),
        count(finite("pressure_bar")).alias("has_pressure"),
        count(finite("rpm")).alias("has_rpm"),
        avg("label_binary").alias("failure_rate"),
    )


def to_unified_schema(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Map raw rows to the features and labels that loading and consolidation would store, without their keys."""
    facts = raw_df.where(feed.is_accepted()).withColumns(feed.fact_columns())
    return feed.unify(facts).where(col("label_binary").isNotNull())


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, feature coverage and failure rate per source in one pass over the raw feeds."""
    return compute_feature_coverage(
        union_by_name(
            to_unified_schema(feed, read_input(spark, data_dir, feed.name))
            for feed in UNIFIED_FEEDS
        )
    )
