"""Tests for filtering the fact tables written by warehouse loads."""

import logging

import pytest

from millwright.plans.consolidation import Reconciliation, consolidate
from millwright.plans.retrieval import (
    FactFilter,
    filter_warehouse_facts,
    measure_filter,
)
from millwright.sources.schemas import MACHINE_MEASURES
from millwright.warehouse.schema import FACT_COMPRESSOR, FACT_PUMP, FACT_TRUCK
from millwright.warehouse.star import create_star
from millwright.warehouse.store import Warehouse
from tests.building import write_tables
from tests.comparing import collect_sorted_rows
from tests.measuring import run_with_metrics


def test_filters_skip_non_matching_rows_in_every_appended_batch(spark, configure):
    configure({"parquet.page.row.count.limit": "100"})
    warehouse = Warehouse.temporary(spark)
    for start in (0, 77_000):
        readings_df = spark.range(start, start + 77_000, numPartitions=1).selectExpr(
            "id AS measurement_id",
            "id % 11 AS equipment_key",
            "2024010100 + id % 7 * 10000 AS time_key",
            "id % 10 = 0 AS is_failing",
        )
        warehouse.append(FACT_PUMP, readings_df, f"from{start}")
    expected_counts = {
        FactFilter(failed=True): 15_400,
        FactFilter(first_hour=2024030100, last_hour=2024030100): 22_000,
        FactFilter(equipment_key=5, source="Pump"): 14_000,
        FactFilter(source="AI4I"): 0,
    }
    for fact_filter, count in expected_counts.items():
        report = measure_filter(warehouse, FACT_PUMP, fact_filter)
        assert (report.rows_matched, report.rows_in_table, report.files_in_table) == (
            count,
            154_000,
            2,
        )
        assert count <= report.rows_read <= 1.5 * count


def test_consolidation_and_filter_reports_avoid_redundant_counts(spark):
    warehouse = Warehouse.temporary(spark)
    row_count = 10_000
    readings_df = spark.range(row_count).selectExpr(
        "id AS measurement_id", "1 AS equipment_key", "2020010100 AS time_key"
    )
    create_star(warehouse).append(FACT_COMPRESSOR, readings_df, "monday")

    reconciliations, metrics = run_with_metrics(spark, lambda: consolidate(warehouse))
    assert (
        Reconciliation(FACT_COMPRESSOR.name, row_count, row_count, 0) in reconciliations
    )
    # Three scans: count the source facts, copy them, and count the copied rows.
    assert 3 * row_count <= metrics.rows_read < 4 * row_count
    assert consolidate(warehouse) == reconciliations

    _, metrics = run_with_metrics(
        spark, lambda: filter_warehouse_facts(spark, "", warehouse)
    )
    # Three scans: two table counts plus the equipment filter, the only one that cannot skip any data.
    assert 3 * row_count <= metrics.rows_read < 4 * row_count


def test_filters_report_row_counts_with_nulls_duplicates_and_empty_tables(
    spark, tmp_path, caplog
):
    cycle = {"udi": 1, **dict.fromkeys(MACHINE_MEASURES, 1)}
    reading = {"reading_no": 1, "compressor_id": "C", "read_at": "2024-01-02 00:00:00"}
    input_dir = write_tables(
        tmp_path,
        machine_cycles=[
            {**cycle, "line_no": 1, "machine_failure": 1},
            {**cycle, "line_no": 2},
        ],
        compressor_readings=[reading] * 3,
        pump_readings=[{"line_no": 1}],
    )
    with caplog.at_level(logging.INFO, "millwright.plans.retrieval"):
        filtered_df = filter_warehouse_facts(spark, input_dir)
    reports = [
        record.args
        for record in caplog.records
        if record.name == "millwright.plans.retrieval"
    ]
    expected_counts = {
        "fact_ai4i": 2,
        "fact_metropt3": 3,
        "fact_pump": 0,
        "fact_fleet_events": 0,
        "fact_sensor_readings": 4,
    }
    assert len(reports) == 12
    assert {(report.table, report.rows_in_table) for _, report in reports} == set(
        expected_counts.items()
    )
    match_counts = sorted(
        (report.table, name, report.rows_matched)
        for name, report in reports
        if report.rows_matched
    )
    assert (
        collect_sorted_rows(filtered_df.groupBy("table_name", "filter_name").count())
        == match_counts
    )


def test_time_range_filter_is_rejected_for_truck_facts():
    with pytest.raises(ValueError, match="no calendar time"):
        FactFilter(first_hour=2024010100).condition(FACT_TRUCK)
