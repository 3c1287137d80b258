"""Principal component analysis (PCA) of how truck running time is distributed across histogram bins."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwright.feeds.trucks import histogram_total, with_numeric_sensors
from millwright.sources.inputs import read_input, create_local_dataframe
from millwright.sources.schemas import TRUCK_HISTOGRAMS

_RESULT_SCHEMA = "component int, bin int, loading double, explained_share double"


def compute_covariance(df: DataFrame) -> np.ndarray | None:
    """Compute the sample covariance of finite double columns in one pass, or ``None`` if no two rows differ.

    Each task computes a partial Gram matrix and Spark sums the results. The data is shifted by its first row,
    which keeps the sums numerically stable and makes them exactly zero for constant input.
    """
    first_row = df.first()
    if first_row is None:
        return None
    origin = np.array(first_row)
    size = len(first_row) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            shifted = (
                np.column_stack([column.to_numpy() for column in batch.columns])
                - origin
            )
            augmented = np.column_stack([np.ones(len(shifted)), shifted])
            gram += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    cells = (
        df.mapInArrow(compute_partial_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .collect()
    )
    sums = np.array([value for _, value in sorted(cells)]).reshape(size, size)
    count = sums[0, 0]
    col_sums = sums[0, 1:]
    cross_products = sums[1:, 1:]
    return (
        (cross_products - np.outer(col_sums, col_sums) / count) / (count - 1)
        if cross_products.any()
        else None
    )


def compute_usage_components(
    readouts_df: DataFrame, family: int, num_components: int = 3
) -> DataFrame:
    """Return a normalised histogram's top principal components, each with its largest-magnitude loading positive."""
    bins = TRUCK_HISTOGRAMS[family]
    totals_df = with_numeric_sensors(readouts_df).withColumn(
        "total", histogram_total(bins)
    )
    covariance = compute_covariance(
        totals_df.where(col("total").isNotNull()).selectExpr(
            *[f"{b} / total AS {b}" for b in bins]
        )
    )
    if covariance is None:
        return create_local_dataframe(readouts_df.sparkSession, [], _RESULT_SCHEMA)

    variances, components = np.linalg.eigh(covariance)
    loadings = []
    for rank in range(1, num_components + 1):
        component, variance_ratio = (
            components[:, -rank],
            max(variances[-rank], 0) / covariance.trace(),
        )
        # Round so that loadings differing only by numerical noise tie, and the lowest bin determines the sign.
        signed = component * np.sign(component[np.abs(component).round(12).argmax()])
        loadings += [
            (rank, bin_no, float(loading), float(variance_ratio))
            for bin_no, loading in enumerate(signed)
        ]
    return create_local_dataframe(readouts_df.sparkSession, loadings, _RESULT_SCHEMA)


def truck_usage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the truck histogram with the most bins."""
    widest_family = max(
        TRUCK_HISTOGRAMS, key=lambda family: len(TRUCK_HISTOGRAMS[family])
    )
    return compute_usage_components(
        read_input(spark, data_dir, "truck_readouts"), widest_family
    )
