"""Predict component repair risk and remaining useful life from truck usage."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from millwright.feeds.trucks import (
    get_latest_records,
    deduplicate_readouts,
    histogram_total,
    with_numeric_sensors,
)
from millwright.functions.columns import alias_columns
from millwright.functions.numbers import finite, to_flag
from millwright.models.training import (
    is_held_out,
    build_robust_feature_stages,
    compute_roc_auc,
    train_pipeline,
    with_probability,
)
from millwright.operators.keyed import join_lookup
from millwright.scratch import materialize
from millwright.sources.inputs import read_inputs
from millwright.sources.schemas import TRUCK_COUNTERS, TRUCK_HISTOGRAMS, TRUCK_SPECS

log = logging.getLogger(__name__)


def build_usage_features() -> dict[str, Column]:
    """Build the usage features for a readout: each counter's rate per time step and each histogram's mean bin.

    Sensor values are cumulative, so one readout summarises all earlier usage.
    """

    def mean_bin(bins: tuple[str, ...]) -> Column:
        return expr(
            " + ".join(f"{bin_no} * {name}" for bin_no, name in enumerate(bins))
        ) / histogram_total(bins)

    return {
        **{
            f"rate_{name}": finite(try_divide(finite(name), finite("time_step")))
            for name in TRUCK_COUNTERS
        },
        **{
            f"mean_bin_{histogram}": mean_bin(bins)
            for histogram, bins in TRUCK_HISTOGRAMS.items()
        },
    }


def predict_repair_risk(
    readouts_df: DataFrame,
    specs_df: DataFrame,
    repairs_df: DataFrame,
    model_location: str | None = None,
) -> DataFrame:
    """Predict each truck's ``repair_probability`` by logistic regression on its specs and latest non-null usage."""
    features = {"age": finite("time_step"), **build_usage_features()}
    usage_df = (
        with_numeric_sensors(readouts_df)
        .dropna(subset="vehicle_id")
        .select("vehicle_id", "line_no", *alias_columns(features))
    )
    recency_key = struct("age", "line_no")
    latest_non_null = [
        max_by(name, when(col(name).isNotNull(), recency_key)).alias(name)
        for name in features
    ]
    labels_df = get_latest_records(repairs_df).select(
        "vehicle_id", to_flag("in_study_repair").alias("repaired")
    )
    features_df = materialize(
        usage_df.groupBy("vehicle_id")
        .agg(*latest_non_null)
        .join(get_latest_records(specs_df), "vehicle_id", "left")
        .join(labels_df, "vehicle_id", "left")
        .withColumn("held_out", is_held_out("vehicle_id") | col("repaired").isNull()),
        "truck-features",
    )

    train_df = features_df.where(~col("held_out")).withColumn(
        "label", col("repaired").cast("int")
    )
    stages = [
        FeatureHasher(
            inputCols=list(TRUCK_SPECS), outputCol="categories", numFeatures=256
        ),
        *build_robust_feature_stages(train_df, list(features), also=["categories"]),
        LogisticRegression(regParam=0.03, standardization=False, maxIter=30, tol=1e-4),
    ]
    scored_df = with_probability(
        train_pipeline(stages, train_df, model_location),
        features_df,
        "repair_probability",
    )
    log.info(
        "Held-out ROC AUC: %s",
        compute_roc_auc(
            scored_df.where("held_out"), col("repaired"), col("repair_probability")
        ),
    )
    return scored_df.select("vehicle_id", "repaired", "held_out", "repair_probability")


def remaining_lives(
    readouts_df: DataFrame, repairs_df: DataFrame, model_location: str | None = None
) -> DataFrame:
    """Predict the time steps until repair (``predicted_remaining``) for each readout, training on repaired trucks.

    The target is square-root transformed, which compresses the long tail and keeps predictions non-negative.
    """
    features = build_usage_features()
    remaining_steps = finite(col("length_of_study_time_step") - col("time_step"))
    usage_df = deduplicate_readouts(
        with_numeric_sensors(readouts_df), *alias_columns(features)
    )
    features_df = materialize(
        join_lookup(usage_df, get_latest_records(repairs_df), ["vehicle_id"]).select(
            *usage_df.columns,
            when(
                to_flag("in_study_repair") & (remaining_steps >= 0), remaining_steps
            ).alias("actual_remaining"),
            is_held_out("vehicle_id").alias("held_out"),
        ),
        "readout-features",
    )

    train_df = (
        features_df.where(~col("held_out"))
        .withColumn("label", sqrt("actual_remaining"))
        .dropna(subset="label")
    )
    stages = [
        *build_robust_feature_stages(train_df, ["time_step", *features]),
        LinearRegression(regParam=0.1, solver="normal"),
    ]
    predicted_remaining = F.pow(greatest("prediction", lit(0.0)), 2).alias(
        "predicted_remaining"
    )
    scored_df = train_pipeline(stages, train_df, model_location).transform(features_df)
    scored_df = scored_df.select(
        "line_no", "vehicle_id", "actual_remaining", "held_out", predicted_remaining
    )
    mae = avg(F.abs(col("predicted_remaining") - col("actual_remaining")))
    log.info(
        "Held-out mean absolute error: %s steps",
        scored_df.where("held_out").agg(mae).first()[0],
    )
    return scored_df


def predict_truck_repair(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Score every truck's risk of a component repair."""
    tables = read_inputs(
        spark, data_dir, "truck_readouts", "truck_specs", "truck_repairs"
    )
    return predict_repair_risk(*tables, model_location)


def predict_remaining_life(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Predict at each truck readout how many time steps remain until the component needs repair."""
    return remaining_lives(
        *read_inputs(spark, data_dir, "truck_readouts", "truck_repairs"), model_location
    )
