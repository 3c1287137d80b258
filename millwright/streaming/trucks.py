"""Streaming jobs for the truck feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwright.feeds.trucks import has_readout_key
from millwright.functions.numbers import finite_array
from millwright.operators.keyed import latest
from millwright.sources.schemas import TRUCK_COUNTERS
from millwright.sources.stored import MergeOnReadTable
from millwright.streaming.job import StreamJob


class TruckSnapshot(StreamJob):
    """Maintains each truck's latest readout by time step. Older readouts that arrive late have no effect."""

    feeds = ("truck_readouts",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._snapshot = MergeOnReadTable(
            spark,
            f"{location}/snapshot",
            "vehicle_id bigint, line_no bigint, data_split string, time_step double, counters array<double>",
            partial(latest, keys=["vehicle_id"], order=["time_step", "line_no"]),
        )

    def prepare(self, readouts_df: DataFrame) -> DataFrame:
        counters = finite_array(*TRUCK_COUNTERS).alias("counters")
        return readouts_df.where(has_readout_key()).select(
            "vehicle_id", "line_no", "data_split", "time_step", counters
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self._snapshot.append(batch_df, batch)

    def result(self) -> DataFrame:
        return self._snapshot.read()
