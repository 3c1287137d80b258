"""Classify the failure mode of each machine cycle from its measurements."""

import logging
from collections import Counter

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, coalesce, col, lit

from millwright.feeds.machines import has_all_measures, recorded_modes
from millwright.functions.columns import name_at
from millwright.functions.failures import FAILURE_MODES, first_failure_code, power_watts
from millwright.functions.numbers import finite
from millwright.models.training import SEED, is_held_out, train_pipeline
from millwright.sources.inputs import read_input
from millwright.sources.schemas import MACHINE_MEASURES

log = logging.getLogger(__name__)

CLASSES = ("NONE", *FAILURE_MODES)
_PRODUCT_GRADES = ["L", "M", "H"]


def build_examples(cycles_df: DataFrame) -> DataFrame:
    """Build ``actual_mode`` and ``features``, including derived physical quantities, for cycles with all measures."""
    derived_features = [
        col("process_temperature_k") - col("air_temperature_k"),
        power_watts(),
        col("tool_wear_min") * col("torque_nm"),
        array_position(lit(_PRODUCT_GRADES), col("product_type")),
    ]
    features = [
        coalesce(finite(value), lit(0.0))
        for value in (*MACHINE_MEASURES, *derived_features)
    ]
    return cycles_df.where(has_all_measures()).select(
        "line_no",
        coalesce(first_failure_code(recorded_modes()), lit("NONE")).alias(
            "actual_mode"
        ),
        coalesce(is_held_out("udi"), lit(True)).alias("held_out"),
        array_to_vector(array(*features)).alias("features"),
    )


def compute_f1_by_mode(predictions_df: DataFrame) -> dict[str, float]:
    """Compute the F1 score of each class present in the labels or predictions."""
    true_positives = Counter()
    class_totals = Counter()
    for actual, predicted, count in (
        predictions_df.groupBy("actual_mode", "predicted_mode").count().collect()
    ):
        class_totals[actual] += count
        class_totals[predicted] += count
        true_positives[actual] += count * (actual == predicted)
    return {
        mode: 2 * true_positives[mode] / class_totals[mode]
        for mode in CLASSES
        if class_totals[mode]
    }


def classify_failure_modes(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Train a classifier on the recorded failure flags and predict a mode for each cycle.

    The modes follow sharp thresholds, so a single decision tree with fine bins captures them and is interpretable.
    """
    examples_df = build_examples(read_input(spark, data_dir, "machine_cycles"))
    label = array_position(lit(list(CLASSES)), col("actual_mode")) - 1
    tree = DecisionTreeClassifier(
        maxDepth=10, maxBins=512, minInstancesPerNode=3, seed=SEED
    )
    model = train_pipeline(
        [tree],
        examples_df.where(~col("held_out")).select("features", label.alias("label")),
        model_location,
    )
    predicted_mode = name_at(CLASSES, col("prediction").cast("int")).alias(
        "predicted_mode"
    )
    predictions_df = model.transform(examples_df).select(
        "line_no", "actual_mode", "held_out", predicted_mode
    )
    log.info("Held-out F1: %s", compute_f1_by_mode(predictions_df.where("held_out")))
    return predictions_df
