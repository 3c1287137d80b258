"""Tests for stored tables, scratch storage and database exports under retries and failures."""

import json
import math
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from millwright.scratch import checkpoint, materialize, get_checkpoint_dir
from millwright.sources.stored import (
    CopyOnWriteTable,
    PartitionedTable,
    StoredTable,
    range_partition,
)
from millwright.warehouse.schema import FACT_UNIFIED
from millwright.warehouse.store import Warehouse
from tests.comparing import collect_sorted_rows


def create_partially_failing_df(spark):
    """Return a DataFrame in which only the last partition raises an error when evaluated."""
    failing_col = when(col("id") < 99, col("id")).otherwise(raise_error("lost"))
    return spark.range(100, numPartitions=4).select(failing_col.alias("id"))


def collect_sorted_ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df)]


def collect_scan_metrics(df):
    """Execute a single-scan query and return the number of files and rows read."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    metrics = execution.executedPlan().collectLeaves().head().metrics()
    return metrics.apply("numFiles").value(), metrics.apply("numOutputRows").value()


def test_batch_append_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "odd [name] {1}")
    assert StoredTable(spark, path, "id bigint").append(spark.range(3), "first") == 3
    reopened_table = StoredTable(spark, path, "id bigint")
    assert reopened_table.append(spark.range(9), "first") == 0
    assert collect_sorted_ids(reopened_table.read()) == [0, 1, 2]


def test_uncommitted_batch_is_invisible_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), "first")
    with pytest.raises(PySparkException):
        table.append(create_partially_failing_df(spark), "second")
    writer_without_marker = spark.range(50).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(tmp_path / "00000003-second"))
    assert collect_sorted_ids(table.read()) == [0]
    table.append(spark.range(7, 8), "second")
    assert collect_sorted_ids(table.read()) == [0, 7]


def test_truncating_table_does_not_delete_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), "rows")
    snapshot_df = table.read()
    table.empty()
    table.append(spark.range(5, 6), "rows")
    assert (collect_sorted_ids(snapshot_df), collect_sorted_ids(table.read())) == (
        [0, 1],
        [5],
    )
    assert table.unused_folders() == [f"{table.path}/00000001-rows"]


@pytest.mark.parametrize("name", ["", "../up", "_emptied", "a b"])
def test_unsafe_batch_names_are_rejected(spark, tmp_path, name):
    with pytest.raises(ValueError, match="batch name"):
        StoredTable(spark, str(tmp_path), "id bigint").append(spark.range(1), name)


def test_only_new_keys_are_appended(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint", range_partition("id", 10)
    )
    table.append_unseen(spark.range(-12, 12), "id", "first")
    overlapping_df = spark.range(8, 14).union(spark.range(13, 14))
    for _ in range(2):
        assert collect_sorted_ids(
            table.append_unseen(overlapping_df, "id", "second")
        ) == [12, 13]
    assert collect_sorted_ids(table.read()) == list(range(-12, 14))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = CopyOnWriteTable(
        spark, str(tmp_path), "id bigint", range_partition("id", 10)
    )
    table.append(spark.range(0, 30, 5), "first")
    unaffected_files = table.read_partitions({0}).inputFiles()
    table.merge(spark.range(11, 22, 10), "second", lambda df: df.where("id < 20"))
    assert collect_sorted_ids(table.read()) == [0, 5, 10, 11, 15]
    assert table.read_partitions({0}).inputFiles() == unaffected_files
    assert table.unused_folders() == [
        f"{table.path}/00000001-first/part={partition_id}" for partition_id in (1, 2)
    ]


def test_failed_merge_preserves_previous_state(spark, tmp_path):
    table = CopyOnWriteTable(
        spark, str(tmp_path), "id bigint", range_partition("id", 10)
    )
    table.append(spark.range(3), "first")
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(1), "second", lambda df: create_partially_failing_df(spark)
        )
    assert collect_sorted_ids(table.read()) == [0, 1, 2]


def test_scratch_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )
    assert collect_sorted_ids(checkpoint(spark.range(2))) == [0, 1]


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_unified_table_filters_avoid_full_scan(spark, configure):
    configure({"parquet.page.row.count.limit": "100"})
    warehouse = Warehouse.temporary(spark)
    readings_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS measurement_id",
        "id % 11 AS equipment_key",
        "2024010100 + id % 7 * 10000 AS time_key",
        "array('AI4I', 'MetroPT3', 'Pump')[int(id % 3)] AS source_system",
        "int(id % 10 = 0) AS label_binary",
    )
    warehouse.append(FACT_UNIFIED, readings_df, "interleaved")
    facts_df = spark.table(f"{warehouse.namespace.name}.fact_sensor_readings")
    for condition in (
        "source_system = 'Pump'",
        "label_binary = 1",
        "time_key >= 2024070100",
        "equipment_key = 5",
    ):
        assert (
            readings_df.where(condition).count()
            <= collect_scan_metrics(facts_df.where(condition))[1]
            < 21_000
        )


def test_highest_key_does_not_read_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", key="id")
    for batch_no, batch_df in enumerate(
        [spark.range(0), spark.range(8), spark.range(3), spark.range(0)]
    ):
        table.append(batch_df, f"part{batch_no}")
    table.read = None
    assert table.highest_key() == 7


def test_tiered_compaction_merges_batches_and_ignores_uncommitted_output(
    spark, tmp_path
):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint", range_partition("id", 4)
    )
    for batch_no in range(7):
        table.append(spark.range(batch_no, batch_no + 1), f"row{batch_no}")
        table.compact(fan_in=2)
    (tmp_path / "00000099-compacted.3.00000001.00000011").mkdir()
    assert [table.read_batches([batch]).count() for batch in table.batches()] == [
        4,
        2,
        1,
    ]
    assert (
        collect_sorted_ids(table.read()),
        collect_sorted_ids(table.read_partitions({1})),
    ) == (list(range(7)), [4, 5, 6])
