"""Failure classification on the unified readings, with per-sensor feature attribution."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    transform,
    when,
)

from millwright.feeds.history import (
    UNIFIED_SOURCES,
    has_known_source,
    has_label,
    is_failure,
)
from millwright.functions.columns import name_at
from millwright.functions.numbers import finite, finite_array
from millwright.models.training import (
    SEED,
    is_held_out,
    compute_roc_auc,
    train_pipeline,
    with_probability,
)
from millwright.scratch import materialize
from millwright.sources.inputs import read_input
from millwright.sources.schemas import UNIFIED_FEATURES

log = logging.getLogger(__name__)

# Lower than any real value, so a tree can isolate missing values with a split.
_MISSING_SENTINEL = -1e30


def build_examples(history_df: DataFrame) -> DataFrame:
    """Select labelled rows with known equipment and source, and pack their features into the ``sensors`` array."""
    return history_df.where(
        col("equipment_key").isNotNull() & has_label() & has_known_source()
    ).select(
        "measurement_id",
        "equipment_key",
        "source_system",
        "label_binary",
        is_held_out("equipment_key").alias("held_out"),
        finite_array(*UNIFIED_FEATURES).alias("sensors"),
    )


def _build_features(sensors: Column) -> Column:
    """Vectorize the source and sensors, plus power and strain, which a tree would need many splits to approximate."""
    sensor_cols = {name: sensors[index] for index, name in enumerate(UNIFIED_FEATURES)}
    interactions = [
        finite(sensor_cols["torque_nm"] * sensor_cols[name])
        for name in ("rpm", "tool_wear_min")
    ]
    source_index = array_position(
        lit(list(UNIFIED_SOURCES)), col("source_system")
    ).cast("double")
    return array_to_vector(
        array(
            source_index,
            *[
                coalesce(v, lit(_MISSING_SENTINEL))
                for v in (*sensor_cols.values(), *interactions)
            ]
        )
    )


def train_failure_model(
    examples_df: DataFrame, location: str | None = None
) -> PipelineModel:
    """Fit a random forest on the training split of the ``build_examples`` output."""
    train_df = examples_df.where(~col("held_out")).select(
        _build_features(col("sensors")).alias("features"),
        col("label_binary").alias("label"),
    )
    classifier = RandomForestClassifier(
        numTrees=16,
        maxDepth=8,
        maxBins=64,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=SEED,
    )
    return train_pipeline([classifier], train_df, location)


def score_failures(
    model: PipelineModel,
    df: DataFrame,
    sensors: Column | None = None,
    output_col: str = "failure_probability",
) -> DataFrame:
    """Add the predicted failure probability. If given, ``sensors`` overrides each row's sensor values."""
    features_df = df.withColumn(
        "features", _build_features(col("sensors") if sensors is None else sensors)
    )
    return with_probability(model, features_df, output_col).drop("features")


def explain_failures(
    model: PipelineModel, examples_df: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return feature attributions, one row per predicted failure and non-null sensor.

    A sensor's ``contribution`` is the drop in probability when only that sensor is replaced with its
    ``typical_value``, the median of the source's healthy training rows. ``sensor_rank`` ranks sensors by contribution
    within a prediction. ``mean_contribution`` and ``overall_rank`` identify the top predictors for each source.
    """
    medians = [
        percentile_approx(col("sensors")[i], 0.5, 1000)
        for i in range(len(UNIFIED_FEATURES))
    ]
    healthy_df = examples_df.where(~col("held_out") & ~is_failure())
    medians_df = healthy_df.groupBy("source_system").agg(
        array(*medians).alias("typical")
    )
    predicted_failures_df = score_failures(model, examples_df).where(
        col("failure_probability") >= threshold
    )
    prediction_cols = [
        "measurement_id",
        "equipment_key",
        "source_system",
        "failure_probability",
    ]

    sensor_no = col("sensor_no")
    typical_value = get("typical", col("sensor_no"))
    per_sensor_df = (
        predicted_failures_df.select(*prediction_cols, "sensors")
        .distinct()
        .join(broadcast(medians_df), "source_system", "left")
        .select("*", posexplode("sensors").alias("sensor_no", "sensor_value"))
        .where(col("sensor_value").isNotNull())
    )
    ablated_sensors = transform(
        "sensors", lambda value, i: when(i == sensor_no, typical_value).otherwise(value)
    )
    contributions_df = score_failures(
        model, per_sensor_df, ablated_sensors, "probability_if_typical"
    ).withColumns(
        {
            "sensor": name_at(UNIFIED_FEATURES, sensor_no),
            "typical_value": typical_value,
            "contribution": col("failure_probability") - col("probability_if_typical"),
        }
    )
    rank = row_number().over(
        Window.partitionBy(*prediction_cols, "sensors").orderBy(
            desc("contribution"), "sensor"
        )
    )
    attribution_cols = [
        "sensor",
        "sensor_value",
        "typical_value",
        "contribution",
        rank.alias("sensor_rank"),
    ]
    return _with_key_predictors(
        materialize(
            contributions_df.select(*prediction_cols, *attribution_cols), "explanations"
        )
    )


def _with_key_predictors(explanations_df: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("source_system").orderBy(desc("mean_contribution"), "sensor")
    )
    importance_df = (
        explanations_df.groupBy("source_system", "sensor")
        .agg(avg("contribution").alias("mean_contribution"))
        .withColumn("overall_rank", rank)
    )
    return explanations_df.join(
        broadcast(importance_df), ["source_system", "sensor"]
    ).select(*explanations_df.columns, "mean_contribution", "overall_rank")


def classify_unified_failures(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Train the failure classifier and score every example, including those from held-out equipment."""
    examples_df = build_examples(read_input(spark, data_dir, "sensor_history"))
    scored_df = score_failures(
        train_failure_model(examples_df, model_location), examples_df
    ).drop("sensors")
    scored_df = materialize(scored_df, "failure-scores")
    for source in UNIFIED_SOURCES:
        held_out_df = scored_df.where(
            col("held_out") & (col("source_system") == source)
        )
        log.info(
            "Held-out ROC AUC for %s: %s",
            source,
            compute_roc_auc(held_out_df, is_failure(), col("failure_probability")),
        )
    return scored_df


def explain_failure_predictions(
    spark: SparkSession, data_dir: str, model: PipelineModel | None = None
) -> DataFrame:
    """Rank sensors by contribution, per predicted failure and per source, so that crews know what to inspect."""
    examples_df = build_examples(read_input(spark, data_dir, "sensor_history"))
    return explain_failures(model or train_failure_model(examples_df), examples_df)
