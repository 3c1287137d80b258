"""Compressor air leak detection: supervised early warnings and unsupervised anomaly scores."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from millwright.feeds.compressors import motor_state, get_distinct_readings
from millwright.feeds.incidents import with_incident, with_phase
from millwright.functions.columns import name_at
from millwright.functions.numbers import finite, integer_divide
from millwright.functions.times import epoch_second, timestamp_ntz_literal
from millwright.models.training import (
    build_robust_feature_stages,
    compute_roc_auc,
    train_pipeline,
    with_probability,
)
from millwright.operators.keyed import join_lookup
from millwright.operators.statistics import compute_median_and_iqr
from millwright.scratch import materialize, new_scratch_path
from millwright.sources.folders import literal_path
from millwright.sources.inputs import read_input, read_inputs
from millwright.sources.schemas import COMPRESSOR_ANALOG

log = logging.getLogger(__name__)

HOLDOUT_START = datetime(2025, 1, 1)

_WARNING_SIGNALS = (
    "tp3",
    "dv_pressure",
    "oil_temperature",
    "motor_current",
    "dv_electric",
)
_SMOOTHING_SECONDS = 120
# Cap on a single sensor's contribution to the anomaly score, in interquartile ranges.
_MAX_DEVIATION = 10.0


def build_warning_features(raw_df: DataFrame) -> DataFrame:
    """Return each reading's signals along with their means over the previous two-minute tumbling window."""
    readings_df = get_distinct_readings(raw_df, *_WARNING_SIGNALS).withColumn(
        "block", integer_divide("second", _SMOOTHING_SECONDS)
    )
    lagged_means_df = readings_df.groupBy(
        "compressor_id", (col("block") + 1).alias("block")
    ).agg(*[finite(avg(name)).alias(f"recent_{name}") for name in _WARNING_SIGNALS])
    return join_lookup(readings_df, lagged_means_df, ["compressor_id", "block"])


def predict_leak_warnings(
    raw_df: DataFrame,
    incidents_df: DataFrame,
    holdout_start: datetime = HOLDOUT_START,
    model_location: str | None = None,
) -> DataFrame:
    """For each reading outside an incident, predict the probability that one starts within ten minutes."""
    features_df = materialize(
        with_phase(build_warning_features(raw_df), incidents_df)
        .where(col("phase") != "during")
        .withColumn("leak_soon", col("phase") == "before")
        .withColumn(
            "held_out",
            col("second") >= epoch_second(timestamp_ntz_literal(holdout_start)),
        ),
        "warning-features",
    )
    train_df = features_df.where(~col("held_out")).withColumn(
        "label", col("leak_soon").cast("int")
    )
    feature_columns = [
        *_WARNING_SIGNALS,
        *(f"recent_{name}" for name in _WARNING_SIGNALS),
    ]
    stages = [
        *build_robust_feature_stages(train_df, feature_columns),
        LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4),
    ]
    scored_df = with_probability(
        train_pipeline(stages, train_df, model_location),
        features_df,
        "leak_probability",
    )
    log.info(
        "Held-out ROC AUC: %s",
        compute_roc_auc(
            scored_df.where("held_out"), col("leak_soon"), col("leak_probability")
        ),
    )
    return scored_df.select(
        "reading_no", "compressor_id", "leak_soon", "held_out", "leak_probability"
    )


def fit_normal_profile(readings_df: DataFrame, path: str) -> DataFrame:
    """Compute each analog sensor's baseline per motor state, save it to ``path`` and return the reloaded profile."""
    stats_df = compute_median_and_iqr(
        readings_df.withColumn("state", _state()), ["state"], COMPRESSOR_ANALOG
    )
    map_entry = struct(
        name_at(COMPRESSOR_ANALOG, "sensor_no"),
        struct("median", "spread", "resolution"),
    )
    profile_df = stats_df.groupBy("state").agg(
        map_from_entries(collect_list(map_entry)).alias("usual")
    )
    baseline_columns = [
        try_element_at("usual", lit(name)).alias(f"usual_{name}")
        for name in COMPRESSOR_ANALOG
    ]
    profile_df.select("state", *baseline_columns).write.parquet(path)
    return readings_df.sparkSession.read.parquet(literal_path(path))


def with_anomaly_score(readings_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Add the root mean square of the sensors' scaled deviations from baseline; missing values contribute zero."""

    def scaled_deviation(name: str) -> Column:
        baseline = col(f"usual_{name}")
        distance = F.abs(col(name) - baseline["median"])
        scaled_distance = least(
            try_divide(distance, baseline["spread"]), lit(_MAX_DEVIATION)
        )
        return when(distance > baseline["resolution"], scaled_distance).otherwise(0.0)

    score = sqrt(
        sum(scaled_deviation(name) ** 2 for name in COMPRESSOR_ANALOG)
        / len(COMPRESSOR_ANALOG)
    )
    # The profile is safe to broadcast: it has one row for each of the four states.
    joined_df = readings_df.withColumn("state", _state()).join(
        broadcast(profile_df), "state", "left"
    )
    return joined_df.select(*readings_df.columns, score.alias("anomaly_score"))


def _state() -> Column:
    return coalesce(motor_state(), lit(-1))


def predict_air_leaks(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Train on the incident reports and predict air leaks up to ten minutes ahead."""
    raw_df, incidents_df = read_inputs(
        spark, data_dir, "compressor_readings", "compressor_incidents"
    )
    return predict_leak_warnings(raw_df, incidents_df, model_location=model_location)


def compressor_anomaly_scores(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each reading. Incident reports are used only for evaluation."""
    readings_df = get_distinct_readings(
        read_input(spark, data_dir, "compressor_readings"), *COMPRESSOR_ANALOG
    )
    profile_df = fit_normal_profile(
        readings_df, model_location or new_scratch_path(spark, "model")
    )
    scored_df = with_anomaly_score(readings_df, profile_df).drop(*COMPRESSOR_ANALOG)
    labeled_df = with_incident(
        scored_df, read_input(spark, data_dir, "compressor_incidents")
    ).select(
        "reading_no",
        "compressor_id",
        "anomaly_score",
        col("incident_id").isNotNull().alias("in_incident"),
    )
    labeled_df = materialize(labeled_df, "anomaly-scores")
    roc_auc = compute_roc_auc(
        labeled_df, col("in_incident"), col("anomaly_score") / _MAX_DEVIATION
    )
    log.info("ROC AUC against the incident reports: %s", roc_auc)
    return labeled_df
