"""Identify compressor operating modes with k-means clustering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, stddev_pop, when

from millwright.feeds.compressors import motor_state, get_distinct_readings
from millwright.scratch import materialize
from millwright.sources.inputs import read_input
from millwright.sources.schemas import COMPRESSOR_ANALOG


def fit_k_means(
    points_df: DataFrame, initial_assignment: Column, max_passes: int = 50
) -> DataFrame:
    """Run Lloyd's algorithm on standardised columns.

    Returns the size and centroid, in original units, of each non-empty ``mode_id``. Clusters are seeded from
    ``initial_assignment``, which Spark ML's KMeans does not support, so their ids keep a stable meaning. Each
    iteration is one aggregation that returns a row per cluster.
    """
    features = points_df.columns
    stddevs = points_df.agg(
        *[when(F.min(f) < F.max(f), stddev_pop(f)).alias(f) for f in features]
    ).first()
    nonzero_stddevs = {
        feature: stddev for feature, stddev in stddevs.asDict().items() if stddev
    }

    def compute_centroids(assignment: Column, previous_assignment: Column) -> DataFrame:
        return (
            points_df.withColumns(
                {"mode_id": assignment, "earlier": previous_assignment}
            )
            .groupBy("mode_id")
            .agg(
                count("*").alias("reading_count"),
                *[avg(feature).alias(feature) for feature in features],
                count_if(col("mode_id") != col("earlier")).alias("moved"),
            )
        )

    assignment = initial_assignment
    centroids = compute_centroids(assignment, assignment).collect()
    for _ in range(max_passes if centroids else 0):
        assignment, previous_assignment = (
            _nearest_cluster(centroids, nonzero_stddevs),
            assignment,
        )
        centroids = compute_centroids(assignment, previous_assignment).collect()
        if not any(centroid.moved for centroid in centroids):
            break
    return compute_centroids(assignment, assignment).drop("moved")


def _nearest_cluster(centroids: Sequence[Row], stddevs: Mapping[str, float]) -> Column:
    """Return the ``mode_id`` of the nearest centroid, breaking ties by lowest id."""

    def squared_distance_sql(centroid: Row) -> str:
        offsets = [
            f"(({feature} - {centroid[feature]!r}D) / {stddev!r}D)"
            for feature, stddev in stddevs.items()
        ]
        return " + ".join(f"{offset} * {offset}" for offset in offsets) or "0D"

    candidates = [
        f"named_struct('distance', {squared_distance_sql(centroid)}, 'mode_id', {centroid.mode_id})"
        for centroid in centroids
    ]
    return expr(f"array_min(array({', '.join(candidates)})).mode_id")


def cluster_compressor_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the readings whose analog values are all finite, using motor state as the initial assignment."""
    readings_df = get_distinct_readings(
        read_input(spark, data_dir, "compressor_readings"), *COMPRESSOR_ANALOG
    )
    return fit_k_means(
        materialize(readings_df.select(*COMPRESSOR_ANALOG).dropna(), "points"),
        motor_state(),
    )
