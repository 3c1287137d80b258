"""Test that chunked appends, inserts, upserts and backfills are idempotent and robust to batching and ordering."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, floor, lit, pmod

from millwright.feeds.compressors import get_distinct_readings
from millwright.plans import incremental
from millwright.sources.inputs import read_input, create_local_dataframe
from millwright.sources.stored import CopyOnWriteTable, StoredTable, range_partition
from tests.building import make_input_df
from tests.comparing import assert_matches_sql, collect_sorted_rows, get_sql_path


@pytest.mark.parametrize(
    ("stop_after", "chunks_after_restart"), [(0, 2), (1, 1), (2, 3)]
)
def test_chunked_append_resumes_without_data_loss_or_rewrites(
    spark, tmp_path, stop_after, chunks_after_restart
):
    source_df = spark.range(-30, 30).select(floor(col("id") / 2).alias("id"))
    table = StoredTable(spark, str(tmp_path), source_df.schema)
    committed_count = incremental.append_in_chunks(
        table, source_df, "id", 3, stop_after
    )
    committed_files = set(table.read().inputFiles())

    reopened_table = StoredTable(spark, str(tmp_path), source_df.schema)
    assert (
        incremental.append_in_chunks(
            reopened_table, source_df, "id", chunks_after_restart
        )
        == 60 - committed_count
    )
    assert incremental.append_in_chunks(reopened_table, source_df, "id", 5) == 0
    assert collect_sorted_rows(reopened_table.read()) == collect_sorted_rows(source_df)
    assert committed_files <= set(reopened_table.read().inputFiles())


def test_insert_new_skips_existing_keys(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "udi bigint, line_no bigint")
    batches = [
        [(5, 2), (5, 1), (None, 3)],
        [(5, 0), (6, 4)],
        [(5, 0), (6, 4)],
        [(None, 9)],
    ]
    results = [
        incremental.insert_new(
            table, create_local_dataframe(spark, b, table.schema), "udi", "line_no"
        )
        for b in batches
    ]
    assert results == [(1, 2), (1, 1), (0, 2), (0, 1)]
    assert collect_sorted_rows(table.read()) == [(5, 1), (6, 4)]


def test_upsert_handles_out_of_order_report_versions(spark, data_dirs, tmp_path):
    reports_df = read_input(spark, data_dirs["awkward"], "compressor_incidents")
    table = CopyOnWriteTable(
        spark, str(tmp_path), reports_df.schema, range_partition("incident_id", 20)
    )
    for batch_id in (2, 0, 2, 1):
        incremental.upsert_reports(
            table, reports_df.where(pmod("line_no", lit(3)) == batch_id)
        )
    current_df = table.read().select(
        "incident_id", *reports_df.drop("incident_id").columns
    )
    assert_matches_sql(
        current_df,
        get_sql_path(incremental.upsert_incident_reports).read_text(),
        data_dirs["awkward"],
    )


def test_backfill_rewrites_only_partitions_with_changed_labels(spark, tmp_path):
    def make_reports_df(*months):
        intervals = [
            {"started_at": datetime(2024, m, 1), "ended_at": datetime(2024, m, 9)}
            for m in months
        ]
        rows = [
            {"line_no": 1, "incident_id": 1, "compressor_id": "C", **interval}
            for interval in intervals
        ]
        return make_input_df(spark, "compressor_incidents", rows)

    raw_rows = [
        {"reading_no": m, "compressor_id": "C", "read_at": f"2024-0{m}-05 12:00:00"}
        for m in (1, 2, 3)
    ]
    readings_df = get_distinct_readings(
        make_input_df(spark, "compressor_readings", raw_rows)
    )
    table = incremental.store_labelled_readings(
        str(tmp_path), readings_df, make_reports_df(1)
    )
    unaffected_files = sorted(table.read_partitions({202401, 202403}).inputFiles())

    assert incremental.backfill_labels(table, make_reports_df(1, 2)) == {202402}
    assert incremental.backfill_labels(table, make_reports_df(1, 2)) == set()
    assert collect_sorted_rows(table.read(), "reading_no", "label_status") == [
        (1, "failure"),
        (2, "failure"),
        (3, "unknown"),
    ]
    assert (
        sorted(table.read_partitions({202401, 202403}).inputFiles()) == unaffected_files
    )
