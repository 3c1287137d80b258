"""Tests for reports on small inputs with hand-calculated expected results."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from millwright.analytics.compressors import compressor_rolling_stats
from millwright.analytics.coverage import source_summary
from millwright.analytics.history import equipment_reliability
from millwright.analytics.machines import failure_rule_flags
from millwright.analytics.pumps import pump_outliers
from millwright.analytics.repairs import truck_survival_curve
from millwright.models.air_leaks import compressor_anomaly_scores
from tests.building import write_tables
from tests.comparing import assert_same_rows, check_job, collect_sorted_rows
from tests.measuring import run_with_metrics

BASE_CYCLE_ROW = {
    "udi": 1,
    "product_type": "L",
    "air_temperature_k": 300.0,
    "process_temperature_k": 310.0,
    "rotational_speed_rpm": 1500,
    "torque_nm": 40.0,
    "tool_wear_min": 100,
    "machine_failure": 0,
}


def lines(rows):
    return [
        {"line_no": n, "reading_no": n, "measurement_id": n, **row}
        for n, row in enumerate(rows)
    ]


def test_failure_rules_at_boundary_values(spark, tmp_path):
    cases = [
        *(
            ("twf_rule", {"tool_wear_min": wear}, expected)
            for wear, expected in {199: 0, 200: 1, 240: 1, 241: 0}.items()
        ),
        (
            "hdf_rule",
            {"process_temperature_k": 308.5, "rotational_speed_rpm": 1379},
            True,
        ),
        (
            "hdf_rule",
            {"process_temperature_k": 308.5, "rotational_speed_rpm": 1380},
            False,
        ),
        (
            "hdf_rule",
            {
                "air_temperature_k": 0.0,
                "process_temperature_k": 8.6,
                "rotational_speed_rpm": 1379,
            },
            False,
        ),
        # At 1,500 rpm, 3,500 W corresponds to 22.282 Nm and 9,000 W to 57.296 Nm.
        *(
            ("pwf_rule", {"torque_nm": torque}, expected)
            for torque, expected in {22.28: 1, 22.29: 0, 57.29: 0, 57.3: 1}.items()
        ),
        ("pwf_rule", {"torque_nm": math.nan}, None),
        *(
            (
                "osf_rule",
                {"product_type": product_type, "tool_wear_min": wear_limit + excess},
                excess,
            )
            for product_type, wear_limit in {"L": 275, "M": 300, "H": 325}.items()
            for excess in (0, 1)
        ),
        ("osf_rule", {"product_type": "l"}, None),
    ]
    input_dir = write_tables(
        tmp_path,
        machine_cycles=lines(BASE_CYCLE_ROW | override for _, override, _ in cases),
    )
    actual = failure_rule_flags(spark, input_dir).orderBy("line_no").collect()
    assert [row[rule] for row, (rule, _, _) in zip(actual, cases, strict=True)] == [
        expected for _, _, expected in cases
    ]


def test_source_summary_counts_only_valid_rows(spark, tmp_path):
    overrides = [
        {},
        {},
        {"product_type": "M "},
        {"machine_failure": 2},
        {"product_type": "LM"},
        {"torque_nm": math.inf},
    ]
    timestamps = [
        "2020-01-01 00:00:00",
        "2026-12-31 23:59:59",
        "2027-01-01 00:00:00",
        "2021-02-29 00:00:00",
    ]
    pump_rows = [
        {"pump_id": 1, "maintenance_flag": 2, "temperature": 1.0, "pressure": math.nan},
        {"pump_id": 1, "maintenance_flag": 0, "temperature": 1.0, "rpm": 5.0},
        {"pump_id": None, "maintenance_flag": 1},
    ]
    input_dir = write_tables(
        tmp_path,
        machine_cycles=lines(BASE_CYCLE_ROW | override for override in overrides),
        compressor_readings=lines(
            {"compressor_id": "C", "read_at": timestamp, "tp2": 1.0}
            for timestamp in timestamps
        ),
        pump_readings=lines(pump_rows),
    )
    assert collect_sorted_rows(source_summary(spark, input_dir)) == [
        ("AI4I", 4, 4, 0, 4, 0.25),
        ("MetroPT3", 2, 0, 2, 0, 0.0),
        ("Pump", 2, 2, 0, 1, 0.5),
    ]


def test_outage_spans_year_boundary_and_ends_at_missing_hour(spark, tmp_path):
    hourly_labels = [
        (2020123122, 0),
        (2020123123, 1),
        (2021010100, 0),
        (2021010100, 1),
        (2021010102, 1),
        (2021010124, 1),
    ]
    history = [
        {"equipment_key": 1, "time_key": time_key, "label_binary": label}
        for time_key, label in hourly_labels
    ]
    history += [
        {"equipment_key": 2, "time_key": 2022060100 + label, "label_binary": label}
        for label in (0, 2)
    ]
    reliability_df = equipment_reliability(
        spark, write_tables(tmp_path, sensor_history=lines(history))
    )
    assert collect_sorted_rows(reliability_df) == [
        (1, 4, 3, 2, 0.5, 1.5, 0.25),
        (2, 1, 0, 0, None, None, 1.0),
    ]


def test_survival_curve_counts_trucks_at_risk_until_censored(spark, tmp_path):
    outcomes = [
        (1, 5.0, 1),
        (1, 10.0, 1),
        (2, 10.0, 0),
        (3, 20.0, 0),
        (4, 30.0, 2),
        (5, 30.0, 0),
        (6, 0.0, 1),
    ]
    columns = ("vehicle_id", "length_of_study_time_step", "in_study_repair")
    input_dir = write_tables(
        tmp_path,
        truck_repairs=lines(dict(zip(columns, row, strict=True)) for row in outcomes),
    )
    expected = [
        (10.0, 5, 1, 1, 0.8, 0.2),
        (20.0, 3, 0, 1, 0.8, 0.2),
        (30.0, 2, 1, 1, 0.4, 0.7),
    ]
    assert_same_rows(
        collect_sorted_rows(truck_survival_curve(spark, input_dir)), expected
    )


def test_spike_on_constant_sensor_has_strictly_highest_anomaly_score(spark, tmp_path):
    rows = [
        {"compressor_id": "C", "read_at": "2024-01-01 00:00:00", "tp3": pressure}
        for pressure in [8.5] * 199 + [500.0]
    ]
    scores_df = compressor_anomaly_scores(
        spark, write_tables(tmp_path, compressor_readings=lines(rows))
    )
    assert collect_sorted_rows(scores_df.where("anomaly_score > 0"), "reading_no") == [
        (199,)
    ]


def test_rolling_stats_use_at_most_three_shuffles(spark, tmp_path):
    readings = [
        (1, "00:00", 1.0),
        (2, "10:00", 3.0),
        (2, "10:00", 3.0),
        (10**9, "10:00", 7.0),
        (3, "20:01", 9.0),
    ]
    rows = [
        {
            "reading_no": n,
            "compressor_id": "C",
            "read_at": f"2024-01-01 00:{t}",
            "tp3": v,
        }
        for n, t, v in readings
    ]
    stats_df = compressor_rolling_stats(
        spark, write_tables(tmp_path, compressor_readings=rows)
    )
    actual = sorted(
        (row.reading_no, row.window_count, row.max_tp3, row.tp3_change)
        for row in stats_df.collect()
    )
    assert actual == [
        (1, 1, 1.0, None),
        (2, 3, 7.0, 2.0),
        (3, 1, 9.0, None),
        (10**9, 3, 7.0, 4.0),
    ]
    plan = (
        stats_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("- Exchange") <= 3


def make_compressor_readings(compressor_id, offsets, first_no=0, step=1):
    """Build one reading per offset, given in seconds since the start of 2024."""
    timestamps = [
        str(datetime(2024, 1, 1) + timedelta(seconds=offset)) for offset in offsets
    ]
    return [
        {
            "reading_no": first_no + n * step,
            "compressor_id": compressor_id,
            "read_at": timestamp,
        }
        | {"tp3": n % 97 / 10, "oil_temperature": n % 89 / 10}
        for n, timestamp in enumerate(timestamps)
    ]


def test_rolling_stats_shuffle_each_reading_about_once(spark, tmp_path):
    rows = make_compressor_readings("C", range(0, 50_000, 10))
    input_dir = write_tables(tmp_path, compressor_readings=rows)
    _, metrics = run_with_metrics(
        spark, lambda: check_job(spark, compressor_rolling_stats, input_dir)
    )
    assert len(rows) <= metrics.rows_shuffled < 1.1 * len(rows)


def test_rolling_stats_distribute_identical_timestamps_across_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_compressor_readings(
        "stuck", [0] * 30_000, first_no=100, step=100
    ) + make_compressor_readings("C", [0, 10])
    stats_df = compressor_rolling_stats(
        spark, write_tables(tmp_path, compressor_readings=rows)
    )
    assert collect_sorted_rows(stats_df.groupBy("window_count").count()) == [
        (1, 1),
        (2, 1),
        (30_000, 30_000),
    ]
    assert (
        max(
            size for _, size in stats_df.groupBy(spark_partition_id()).count().collect()
        )
        < 15_000
    )


def test_rolling_stats_are_unchanged_by_heavy_duplication(spark, tmp_path):
    rows = make_compressor_readings("C", [n // 3 * 70 for n in range(900)])
    baseline_dir = write_tables(tmp_path / "calm", compressor_readings=rows)
    duplicated_dir = write_tables(
        tmp_path / "flooded", compressor_readings=rows + rows[:1] * 30_000
    )
    actual, metrics = run_with_metrics(
        spark,
        lambda: collect_sorted_rows(compressor_rolling_stats(spark, duplicated_dir)),
    )
    assert actual == collect_sorted_rows(compressor_rolling_stats(spark, baseline_dir))
    assert metrics.rows_shuffled < 2 * len(rows)


@pytest.mark.parametrize("copies", [1, 30_000])
def test_rolling_stats_handle_null_keys_duplicate_ids_and_invalid_values(
    spark, tmp_path, copies
):
    # These faulty readings are synthetic test data.
    readings = [
        *[(5, "C", "2024-01-01 00:00:00", 8.0, 60.0)] * copies,
        (5, "C", "2024-01-01 00:00:00", 4.0, math.inf),
        *[(None, "C", "2024-01-01 00:00:00", 2.0, None)] * 2,
        (-1, "C", "2024-01-01 00:00:00", 1.0, 70.0),
        (6, "C", "2024-01-01 00:10:01", math.nan, None),
        (7, None, "2024-01-01 00:00:00", 1.0, 1.0),
        (8, "C", None, 1.0, 1.0),
        (9, "C", "2024-02-30 00:00:00", 1.0, 1.0),
        (10, "", "2024-01-01 00:00:00", 3.0, 1.0),
    ]
    columns = ("reading_no", "compressor_id", "read_at", "tp3", "oil_temperature")
    input_dir = write_tables(
        tmp_path,
        compressor_readings=[dict(zip(columns, row, strict=True)) for row in readings],
    )
    assert collect_sorted_rows(compressor_rolling_stats(spark, input_dir)) == [
        (None, "C", 4, 65.0, None, 1.0, 8.0, 1.0),
        (-1, "C", 4, 65.0, None, 1.0, 8.0, None),
        (5, "C", 4, 65.0, None, 1.0, 8.0, 2.0),
        (5, "C", 4, 65.0, None, 1.0, 8.0, 4.0),
        (6, "C", 1, None, None, None, None, None),
        (10, "", 1, 1.0, None, 3.0, 3.0, None),
    ]


def test_pump_outliers_use_exact_medians(spark, tmp_path):
    rows = [
        {"pump_id": 1, "rpm": rpm, "pressure": 5.0}
        for rpm in (1.0, 2.0, 2.0, 4.0, 5.0, 100.0, math.nan)
    ]
    outliers_df = pump_outliers(
        spark, write_tables(tmp_path, pump_readings=lines(rows))
    )
    assert_same_rows(
        collect_sorted_rows(outliers_df),
        [(5, "rpm", 1, 100.0, 3.0, 1.5, 0.6745 * 97 / 1.5)],
    )
