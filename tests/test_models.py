"""Tests for model quality on held-out rows and for leakage of held-out labels into training."""

import math
import random

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from millwright.models import air_leaks, failure_modes, truck_wear, unified_failures
from millwright.models.training import compute_roc_auc
from millwright.sources.inputs import read_inputs, create_local_dataframe
from tests.building import make_input_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    load_tables_into_duckdb,
    collect_sorted_rows,
)

READINGS_SQL = """
SELECT reading_no, coalesce(bool_or(started_at <= t AND t < ended_at), false) AS covered,
       coalesce(bool_or(t < started_at AND started_at <= t + INTERVAL 600 SECOND), false) AS soon, year(t) >= 2025
FROM (SELECT *, try_strptime(read_at, '%Y-%m-%d %H:%M:%S') AS t FROM compressor_readings)
LEFT JOIN (FROM compressor_incidents WHERE started_at < ended_at) USING (compressor_id)
WHERE strftime(t, '%Y-%m-%d %H:%M:%S') = read_at AND year(t) BETWEEN 2020 AND 2026
GROUP BY reading_no, t
"""

LATEST_REPAIRS_SQL = "(FROM truck_repairs QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY line_no DESC) = 1)"

# Expected output of each job, excluding its last column (the prediction).
KNOWN_COLUMNS_SQL = {
    unified_failures.classify_unified_failures: """
        SELECT measurement_id, equipment_key, source_system, label_binary, equipment_key % 5 = 0 AS held_out
        FROM sensor_history
        WHERE equipment_key IS NOT NULL AND label_binary IN (0, 1) AND source_system IN ('AI4I', 'MetroPT3', 'Pump')
    """,
    failure_modes.classify_failure_modes: """
        SELECT line_no, CASE WHEN twf <> 0 THEN 'TWF' WHEN hdf <> 0 THEN 'HDF' WHEN pwf <> 0 THEN 'PWF'
                             WHEN osf <> 0 THEN 'OSF' WHEN rnf <> 0 THEN 'RNF' ELSE 'NONE' END AS actual_mode,
               udi IS NULL OR udi % 5 = 0 AS held_out
        FROM machine_cycles
        WHERE isfinite(air_temperature_k + process_temperature_k + rotational_speed_rpm + torque_nm + tool_wear_min)
    """,
    truck_wear.predict_truck_repair: f"""
        SELECT DISTINCT vehicle_id, in_study_repair <> 0 AS repaired, vehicle_id % 5 = 0 OR repaired IS NULL AS held_out
        FROM truck_readouts LEFT JOIN {LATEST_REPAIRS_SQL} USING (vehicle_id)
        WHERE vehicle_id IS NOT NULL
    """,
    truck_wear.predict_remaining_life: f"""
        SELECT line_no, vehicle_id,
               if(in_study_repair <> 0 AND isfinite(steps) AND steps >= 0, steps, NULL) AS actual_remaining,
               vehicle_id % 5 = 0 AS held_out
        FROM (SELECT max(r.line_no) AS line_no, vehicle_id, time_step, in_study_repair,
                     length_of_study_time_step - time_step AS steps
              FROM truck_readouts r LEFT JOIN {LATEST_REPAIRS_SQL} USING (vehicle_id) GROUP BY ALL)
        WHERE vehicle_id IS NOT NULL AND isfinite(time_step)
    """,
}


def compute_exact_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_binned_auc_approximates_exact_auc(spark):
    rng = random.Random(2)
    rows = [
        (rng.random() < score, score) for score in (rng.random() for _ in range(2000))
    ]
    scored_df = create_local_dataframe(
        spark, [*rows, (None, 0.5)], "label boolean, score double"
    )
    expected = compute_exact_auc(
        *(pd.Series(column) for column in zip(*rows, strict=True))
    )
    assert compute_roc_auc(scored_df, col("label"), col("score")) == pytest.approx(
        expected, abs=1e-3
    )
    assert compute_roc_auc(scored_df.where("label"), col("label"), col("score")) is None


@pytest.mark.parametrize("job", KNOWN_COLUMNS_SQL)
def test_edge_case_rows_have_expected_labels_and_predictions(spark, data_dirs, job):
    result_df = job(spark, data_dirs["awkward"])
    *known_cols, prediction_col = result_df.columns
    assert_matches_sql(
        result_df.dropna(subset=prediction_col).select(known_cols),
        KNOWN_COLUMNS_SQL[job],
        data_dirs["awkward"],
    )


def test_failure_classifier_generalises_to_held_out_equipment(
    spark, large_data_dir, tmp_path
):
    scores = unified_failures.classify_unified_failures(
        spark, large_data_dir, str(tmp_path / "model")
    ).toPandas()
    assert (scores.held_out == (scores.equipment_key % 5 == 0)).all()
    assert scores.failure_probability.between(0, 1).all()
    for _, source_scores in scores[scores.held_out].groupby("source_system"):
        assert (
            compute_exact_auc(
                source_scores.label_binary, source_scores.failure_probability
            )
            >= 0.75
        )
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_failure_explanations_rank_predictive_sensor_first(spark):
    rng = random.Random(4)
    history = [
        {
            "measurement_id": n,
            "equipment_key": n,
            "source_system": "Pump",
            "label_binary": int(n % 4 == 0),
            "vibration": rng.random() + 5 * (n % 4 == 0),
            "rpm": rng.choice([rng.random(), math.nan, None, 1e300]),
        }
        for n in range(400)
    ]
    examples_df = unified_failures.build_examples(
        make_input_df(spark, "sensor_history", history)
    )
    explanations_df = unified_failures.explain_failures(
        unified_failures.train_failure_model(examples_df), examples_df
    )
    top_sensors = collect_sorted_rows(
        explanations_df.where("sensor_rank = 1"),
        "measurement_id",
        "sensor",
        "overall_rank",
    )
    assert top_sensors == [(n, "vibration", 1) for n in range(0, 400, 4)]


def test_single_class_training_data_yields_constant_model(spark):
    history = [
        {
            "measurement_id": n,
            "equipment_key": n,
            "source_system": "Pump",
            "label_binary": n,
        }
        for n in (0, 1)
    ]
    examples_df = unified_failures.build_examples(
        make_input_df(spark, "sensor_history", history)
    )
    scores_df = unified_failures.score_failures(
        unified_failures.train_failure_model(examples_df), examples_df
    )
    assert collect_sorted_rows(scores_df, "held_out", "failure_probability") == [
        (False, 1.0),
        (True, 1.0),
    ]


def test_failure_mode_classifier_meets_macro_f1_threshold(spark, large_data_dir):
    cycles = (
        failure_modes.classify_failure_modes(spark, large_data_dir)
        .where("held_out")
        .toPandas()
    )
    f1_scores = []
    for mode in ("HDF", "PWF", "OSF"):
        actual = cycles.actual_mode == mode
        predicted = cycles.predicted_mode == mode
        f1_scores.append(
            2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())
        )
    assert sum(f1_scores) / 3 >= 0.6


def test_repair_model_generalises_to_held_out_trucks(spark, large_data_dir):
    trucks = truck_wear.predict_truck_repair(spark, large_data_dir).toPandas()
    assert trucks.vehicle_id.is_unique
    assert trucks.repair_probability.between(0, 1).all()
    labelled = trucks[trucks.held_out].dropna()
    assert compute_exact_auc(labelled.repaired, labelled.repair_probability) >= 0.7


def test_remaining_life_model_beats_median_baseline(spark, large_data_dir):
    labelled = (
        truck_wear.predict_remaining_life(spark, large_data_dir).toPandas().dropna()
    )
    held_out = labelled[labelled.held_out]
    train_median = labelled[~labelled.held_out].actual_remaining.median()
    mae = (held_out.predicted_remaining - held_out.actual_remaining).abs().mean()
    assert mae <= 0.95 * (train_median - held_out.actual_remaining).abs().mean()


def test_held_out_truck_labels_do_not_leak_into_training(spark, data_dirs):
    table_names = ("truck_readouts", "truck_specs", "truck_repairs")
    readouts_df, specs_df, repairs_df = read_inputs(
        spark, data_dirs["awkward"], *table_names
    )
    label_dfs = (repairs_df, repairs_df.where("vehicle_id % 5 <> 0"))
    risk_predictions = [
        collect_sorted_rows(
            truck_wear.predict_repair_risk(readouts_df, specs_df, df),
            "vehicle_id",
            "repair_probability",
        )
        for df in label_dfs
    ]
    life_predictions = [
        collect_sorted_rows(
            truck_wear.remaining_lives(readouts_df, df),
            "line_no",
            "predicted_remaining",
        )
        for df in label_dfs
    ]
    assert_same_rows(*risk_predictions, tolerance=1e-6)
    assert_same_rows(*life_predictions, tolerance=1e-6)
    assert all(0 <= probability <= 1 for _, probability in risk_predictions[0])
    assert all(0 <= steps < math.inf for _, steps in life_predictions[0])


def test_air_leak_model_generalises_to_held_out_years(spark, large_data_dir):
    predictions = (
        air_leaks.predict_air_leaks(spark, large_data_dir).where("held_out").toPandas()
    )
    assert (
        compute_exact_auc(predictions.leak_soon, predictions.leak_probability) >= 0.75
    )


def test_anomaly_scores_rise_during_incidents(spark, large_data_dir):
    scores = air_leaks.compressor_anomaly_scores(spark, large_data_dir).toPandas()
    assert compute_exact_auc(scores.in_incident, scores.anomaly_score) >= 0.75


def test_edge_case_readings_have_expected_labels_and_finite_scores(spark, data_dirs):
    with load_tables_into_duckdb(data_dirs["awkward"]) as connection:
        expected = connection.sql(READINGS_SQL).fetchall()
    predictions = collect_sorted_rows(
        air_leaks.predict_air_leaks(spark, data_dirs["awkward"]).drop("compressor_id")
    )
    non_incident_rows = [
        (reading_no, leak_soon, held_out)
        for reading_no, in_incident, leak_soon, held_out in expected
        if not in_incident
    ]
    assert_same_rows([row[:3] for row in predictions], non_incident_rows)
    assert all(0 <= probability <= 1 for *_, probability in predictions)

    scores = collect_sorted_rows(
        air_leaks.compressor_anomaly_scores(spark, data_dirs["awkward"])
    )
    assert_same_rows(
        [(n, in_incident) for n, _, _, in_incident in scores],
        [row[:2] for row in expected],
    )
    assert all(math.isfinite(score) for _, _, score, _ in scores)
