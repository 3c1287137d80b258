"""Shared training utilities: feature preprocessing, model persistence and evaluation."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from millwright.operators.statistics import compute_median_and_iqr
from millwright.scratch import new_scratch_path

SEED = 17

_MAX_SCALED = 4
_AUC_BINS = 4096


def is_held_out(id_column: str) -> Column:
    """Assign every fifth id to the holdout set, so models are evaluated on unseen units."""
    return col(id_column) % 5 == 0


def build_robust_feature_stages(
    train_df: DataFrame, input_columns: Sequence[str], also: Sequence[str] = ()
) -> list[Transformer]:
    """Build the pipeline stages that scale ``input_columns`` and assemble ``features`` for a linear model.

    Inputs are centred on their training median, scaled by their interquartile range and clipped to limit the
    influence of outliers. Missing values are imputed with the median. Columns in ``also`` are appended unscaled.
    """
    stats_by_column = {
        input_columns[row.sensor_no]: (row.median, row.spread)
        for row in compute_median_and_iqr(train_df, [], input_columns).collect()
    }
    select_exprs = []
    for name in input_columns:
        median, iqr = stats_by_column.get(name, (0.0, 0.0))
        scaled_sql = f"coalesce(nanvl(({name} - double('{median}')) / double('{iqr or 1}'), 0D), 0D)"
        select_exprs.append(
            f"greatest(-{_MAX_SCALED}D, least({_MAX_SCALED}D, {scaled_sql})) AS scaled_{name}"
        )
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"),
        VectorAssembler(
            inputCols=[*(f"scaled_{name}" for name in input_columns), *also],
            outputCol="features",
        ),
    ]


def train_pipeline(
    stages: Sequence[Estimator | Transformer], train_df: DataFrame, path: str | None
) -> PipelineModel:
    """Fit a pipeline to the ``label`` column, save it to a new path and return the reloaded model.

    If the label is constant, the model always predicts that label. If the training set is empty, it predicts 0.
    """
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {float(min_label or 0)!r}D AS prediction FROM __THIS__"
            )
        ]
    path = path or new_scratch_path(train_df.sparkSession, "model")
    Pipeline(stages=list(stages)).fit(train_df).save(path)
    return PipelineModel.load(path)


def with_probability(
    model: PipelineModel, df: DataFrame, output_column: str
) -> DataFrame:
    """Add a binary classifier's predicted probability of label 1 as ``output_column``."""
    scored_df = model.transform(df)
    probability = (
        vector_to_array("probability")[1]
        if "probability" in scored_df.columns
        else col("prediction")
    )
    return scored_df.select(*df.columns, probability.alias(output_column))


def compute_roc_auc(
    scored_df: DataFrame, is_positive: Column, score: Column
) -> float | None:
    """Compute the ROC AUC for scores in [0, 1], or return ``None`` if either class is missing.

    Scores are aggregated into a few thousand bins to avoid a global sort.
    """
    bins = (
        scored_df.groupBy(floor(score * _AUC_BINS))
        .agg(count_if(is_positive), count_if(~is_positive))
        .collect()
    )
    _, positives, negatives = np.array(sorted(bins), dtype=float).reshape(-1, 3).T
    pair_count = positives.sum() * negatives.sum()
    return (
        float(positives @ (negatives.cumsum() - negatives / 2) / pair_count)
        if pair_count
        else None
    )
