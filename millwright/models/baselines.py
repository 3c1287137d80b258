"""Estimate each compressor's operating baseline from unlabeled data using sigma clipping."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.feeds.compressors import get_distinct_readings
from millwright.functions.columns import name_at
from millwright.operators.clipping import Summary, clip_blocks, cut_blocks
from millwright.operators.iteration import iterate_until_converged
from millwright.operators.keyed import join_lookup
from millwright.operators.statistics import unpivot_finite_values
from millwright.scratch import materialize
from millwright.sources.inputs import read_input

BASELINE_SENSORS = ("tp3", "reservoirs", "oil_temperature")

_BLOCK_SCHEMA = "value_list array<double>, count_list array<long>, " + ", ".join(
    f"{name} double" for name in Summary._fields
)
_STATE_SCHEMA = (
    "value_count long, kept_count long, rounds int, baseline_mean double, baseline_stddev double, "
    "lower double, upper double, settled boolean"
)
_BLOCKS_PER_ROW_GROUP = 128


def compute_sigma_clipped_stats(
    values_df: DataFrame,
    keys: Sequence[str],
    sigmas: float = 3,
    max_passes: int = 50,
    block_size: int = 10_000,
) -> DataFrame:
    """Compute the mean and standard deviation per key after iteratively removing outliers beyond ``sigmas``.

    The ``value`` column must be finite. It is scanned once into a sorted histogram, which is split into blocks of at
    most ``block_size`` distinct values. Each group retains a contiguous range, so an iteration needs the values of
    the two boundary blocks and only the moments of the interior blocks. Each iteration runs clipping passes until
    a bound moves into another block.
    """
    blocks_df = _build_histogram_blocks(values_df, keys, block_size)
    schema = _build_keyed_schema(values_df, keys, _STATE_SCHEMA)
    block_min, block_max, lower_bound, upper_bound = map(
        col, ("lowest", "highest", "lower", "upper")
    )
    is_boundary_block = (block_min <= lower_bound) | (block_max >= upper_bound)
    clip = partial(
        clip_blocks,
        sigmas=sigmas,
        max_passes=max_passes,
        schema=to_arrow_schema(schema),
    )

    def discard_outliers(state_df: DataFrame) -> DataFrame:
        bounds_df = state_df.select(*keys, "value_count", "rounds", "lower", "upper")
        in_range_df = join_lookup(blocks_df, bounds_df, keys, "inner").where(
            (block_max >= lower_bound) & (block_min <= upper_bound)
        )
        pruned_df = in_range_df.withColumns(
            {
                name: when(is_boundary_block, col(name))
                for name in ("value_list", "count_list")
            }
        )
        return pruned_df.groupBy(*keys).applyInArrow(
            lambda group: clip(group.sort_by("lowest")), schema
        )

    initial_bounds_df = blocks_df.groupBy(*keys).agg(
        F.sum(col("size").cast("long")).alias("value_count"),
        lit(0).alias("rounds"),
        F.min(block_min).alias("lower"),
        F.max(block_max).alias("upper"),
    )
    initial_state_df = discard_outliers(materialize(initial_bounds_df, "ranges"))
    return iterate_until_converged(initial_state_df, discard_outliers, max_passes).drop(
        "lower", "upper"
    )


def compressor_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline mean and standard deviation of each compressor's pressures and oil temperature."""
    readings_df = get_distinct_readings(
        read_input(spark, data_dir, "compressor_readings"), *BASELINE_SENSORS
    )
    values_df = unpivot_finite_values(readings_df, ["compressor_id"], BASELINE_SENSORS)
    baselines_df = compute_sigma_clipped_stats(
        values_df, ["compressor_id", "sensor_no"]
    ).withColumnRenamed("sensor_no", "sensor")
    return baselines_df.withColumn("sensor", name_at(BASELINE_SENSORS, "sensor"))


def _build_histogram_blocks(
    values_df: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    histogram_df = values_df.groupBy(
        *keys, col("value").cast("double").alias("value")
    ).count()
    sorted_df = histogram_df.repartitionByRange(*keys, "value").sortWithinPartitions(
        *keys, "value"
    )
    split_into_blocks = partial(cut_blocks, keys=list(keys), block_size=block_size)
    blocks_df = sorted_df.mapInArrow(
        split_into_blocks, _build_keyed_schema(values_df, keys, _BLOCK_SCHEMA)
    )
    return materialize(blocks_df, "histograms", _BLOCKS_PER_ROW_GROUP)


def _build_keyed_schema(df: DataFrame, keys: Sequence[str], ddl: str) -> StructType:
    return StructType([*df.select(*keys).schema.toNullable(), *StructType.fromDDL(ddl)])
