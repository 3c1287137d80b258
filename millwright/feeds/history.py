"""Predicates for legacy unified readings, which were loaded without enforcing constraints."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from millwright.feeds import compressors, machines, pumps

# Trucks are excluded: they have neither a timestamp nor any of the shared features.
UNIFIED_FEEDS = (machines.FEED, compressors.FEED, pumps.FEED)
UNIFIED_SOURCES = tuple(feed.kind.source_system for feed in UNIFIED_FEEDS)


def has_known_source() -> Column:
    """Return whether the row's source exactly matches one of the unified sources."""
    return col("source_system").isin(*UNIFIED_SOURCES)


def has_label() -> Column:
    """Return whether the row is labelled 0 or 1."""
    return col("label_binary").isin(0, 1)


def is_failure() -> Column:
    """Return whether the row is labelled as a failure."""
    return col("label_binary") == 1
