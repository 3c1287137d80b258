"""The hourly calendar dimension."""

import threading
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, hour, lit

from millwright.functions.times import (
    CALENDAR_END,
    CALENDAR_START,
    EPOCH,
    SYNTHETIC_CLOCK_START,
    date_parts,
    from_epoch_second,
    in_calendar,
    shift_of,
    time_key,
)
from millwright.warehouse.schema import DIM_TIME
from millwright.warehouse.store import Warehouse

_HOUR = timedelta(hours=1)
_HOURS_PER_TASK = 250_000

# Prevents concurrent loads from inserting duplicate hours.
_extension_lock = threading.Lock()


@dataclass(frozen=True)
class HourRange:
    """A half-open range of hours. Uses epoch hours because synthetic timestamps can exceed Python's datetime range."""

    start: int
    stop: int

    @classmethod
    def between(cls, start: datetime, end: datetime) -> "HourRange":
        """Return the range from ``start`` (inclusive) to ``end`` (exclusive)."""
        return cls((start - EPOCH) // _HOUR, (end - EPOCH) // _HOUR)

    @classmethod
    def years(cls, first_year: int, last_year: int) -> "HourRange":
        """Return the range covering ``first_year`` through ``last_year``, inclusive."""
        return cls.between(datetime(first_year, 1, 1), datetime(last_year + 1, 1, 1))

    @classmethod
    def of_invented_clock(cls, row_count: int, step: timedelta) -> "HourRange":
        """Return the range covered by synthetic timestamps that advance by ``step`` per row."""
        start = (SYNTHETIC_CLOCK_START - EPOCH) // _HOUR
        elapsed_seconds = (row_count - 1) * int(step.total_seconds())
        return cls(start, start + elapsed_seconds // 3600 + 1 if row_count else start)

    @property
    def batch(self) -> str:
        """The batch name under which the range is stored."""
        return f"hours_{self.start}_{self.stop}"

    @classmethod
    def of_batch(cls, batch: str) -> "HourRange":
        """Parse a range from its batch name."""
        return cls(*map(int, batch.split("_")[1:]))

    def covers(self, other: "HourRange") -> bool:
        """Return whether this range fully contains ``other``."""
        return self.start <= other.start and other.stop <= self.stop

    def rows(self, spark: SparkSession) -> DataFrame:
        """Generate one calendar row per hour, with hours since the Unix epoch as ``hour_no``."""
        num_partitions = (self.stop - self.start) // _HOURS_PER_TASK + 1
        timestamp = col("full_timestamp")
        return (
            spark.range(self.start, self.stop, numPartitions=num_partitions)
            .select(
                col("id").alias("hour_no"),
                from_epoch_second(col("id") * 3600).alias("full_timestamp"),
            )
            .withColumns(
                {
                    "time_key": time_key(timestamp),
                    **date_parts(timestamp),
                    "shift": shift_of(hour(timestamp)),
                }
            )
        )


STANDARD_HOURS = HourRange.between(CALENDAR_START, CALENDAR_END)


def add_hours(warehouse: Warehouse, hours: HourRange = STANDARD_HOURS) -> int:
    """Insert missing hours into the calendar and return the number inserted. Existing rows are left unchanged.

    Existing ranges are parsed from batch names, which avoids a table scan.
    """
    with _extension_lock:
        existing_ranges = [
            HourRange.of_batch(batch) for batch in warehouse.batches(DIM_TIME)
        ]
        if any(existing.covers(hours) for existing in existing_ranges):
            return 0
        new_hours_df = hours.rows(warehouse.spark).withColumn(
            "range_no", lit(len(existing_ranges) + 1)
        )
        for existing in existing_ranges:
            new_hours_df = new_hours_df.where(
                ~col("hour_no").between(existing.start, existing.stop - 1)
            )
        return warehouse.append(DIM_TIME, new_hours_df, hours.batch)


def filter_to_stored_calendar(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Keep rows whose ``time_key`` matches a stored hour within the standard calendar range.

    Hours added outside that range for synthetic timestamps are excluded, which also caps the broadcast at 61,368 keys.
    """
    keys_df = (
        warehouse.read(DIM_TIME)
        .where(in_calendar("full_timestamp"))
        .select(col("time_key").alias("stored_key"))
    )
    # Null-safe equality stops the optimizer from inferring a null check that would recompute each row's join key.
    return df.join(
        broadcast(keys_df), col("time_key").eqNullSafe(col("stored_key")), "left_semi"
    )
