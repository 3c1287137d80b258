"""Tests for streaming jobs with late data, duplicates, restarts and replayed micro-batches."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millwright.streaming.compressors import (
    CompressorIngest,
    CompressorWindows,
    IncidentMatches,
    LowPressureAlarms,
)
from millwright.streaming.history import SourceSummary
from millwright.streaming.pumps import PumpFileIngest, PumpStatus
from millwright.streaming.trucks import TruckSnapshot
from tests.building import write_files, write_part_file
from tests.comparing import collect_sorted_rows

# A midnight that falls on a partition boundary for every job's tables.
START_TIME = datetime(1970, 1, 1) + timedelta(days=55 * 360)


def make_timestamp(offset_seconds: int) -> datetime:
    return START_TIME + timedelta(seconds=offset_seconds)


def make_reading(reading_no: int, offset_seconds: int, **signals: float) -> dict:
    return {
        "reading_no": reading_no,
        "compressor_id": "C",
        "read_at": str(make_timestamp(offset_seconds)),
        **signals,
    }


def crash_before_commit_and_restart(
    spark, job_class, state_dir: Path, input_dirs: list[str]
):
    """Fail the job after it writes a batch but before Spark commits the checkpoint, then restart it."""

    class CrashingJob(job_class):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        CrashingJob(spark, str(state_dir)).catch_up(*input_dirs)
    job = job_class(spark, str(state_dir))
    job.catch_up(*input_dirs)
    return job


@pytest.fixture
def stream(spark, tmp_path):
    """Run a job over input batches (one row list per feed), restarting it for each and crashing it on the second."""

    def run_job(job_class, *batches):
        input_dirs = [str(tmp_path / feed) for feed in job_class.feeds]
        for batch_index, batch in enumerate(batches):
            for feed, rows in zip(
                job_class.feeds,
                batch if len(job_class.feeds) > 1 else [batch],
                strict=True,
            ):
                write_part_file(tmp_path / feed, feed, rows)
            if batch_index == 1:
                crash_before_commit_and_restart(
                    spark, job_class, tmp_path / "state", input_dirs
                )
            else:
                job_class(spark, str(tmp_path / "state")).catch_up(*input_dirs)
        return job_class(spark, str(tmp_path / "state"))

    return run_job


def test_ingest_deduplicates_readings(stream):
    first = make_reading(1, 0, tp2=math.inf)
    second = make_reading(10**12, -1, tp2=2.0)
    invalid_time_rows = [
        {**make_reading(3, 0), "read_at": None},
        make_reading(4, -(10**9)),
    ]
    job = stream(
        CompressorIngest, [first, first], [second, first, *invalid_time_rows], [second]
    )
    assert collect_sorted_rows(
        job.result(), "reading_no", "pressure_bar", "label_binary"
    ) == [(1, None, 0), (10**12, 2.0, 0)]
    assert collect_sorted_rows(job.quarantine.read(), "reading_no", "reason") == [
        (3, "bad_time"),
        (4, "outside_calendar"),
    ]


def test_late_reading_updates_window_aggregates(stream):
    early = make_reading(1, 0, motor_current=1.0)
    late = make_reading(3, 299, motor_current=3.0)
    job = stream(
        CompressorWindows,
        [early, make_reading(2, 300, motor_current=math.nan)],
        [late, early],
        [late],
    )
    windows = collect_sorted_rows(
        job.result(), "window_start", "reading_count", "mean_motor_current"
    )
    assert windows == [
        (make_timestamp(-300), 2, 2.0),
        (make_timestamp(0), 3, 2.0),
        (make_timestamp(300), 1, None),
    ]


def test_late_signal_merges_two_alarms(stream):
    signals = [
        make_reading(n, offset, lps=1.0, tp3=float(n))
        for n, offset in enumerate([-30, 90, 151, 30])
    ]
    job = stream(
        LowPressureAlarms,
        signals[:3],
        [signals[3], signals[0]],
        [make_reading(9, 120, lps=0.0)],
    )
    assert collect_sorted_rows(job.result()) == [
        ("C", make_timestamp(-30), make_timestamp(90), 3, 0.0),
        ("C", make_timestamp(151), make_timestamp(151), 1, 2.0),
    ]


def test_readings_join_reports_regardless_of_arrival_order(stream):
    def make_report(line_no, start, end):
        interval = {
            "started_at": make_timestamp(start),
            "ended_at": make_timestamp(end),
        }
        return {"line_no": line_no, "incident_id": 7, "compressor_id": "C", **interval}

    job = stream(
        IncidentMatches,
        ([make_reading(1, -5), make_reading(2, 10)], [make_report(1, 10, 20)]),
        (
            [make_reading(3, 19), make_reading(4, 20), make_reading(2, 10)],
            [make_report(2, -(10**7), 11)],
        ),
        ([make_reading(5, -(10**6))], []),
    )
    assert collect_sorted_rows(job.result(), "reading_no", "report_line_no") == [
        (1, 2),
        (2, 1),
        (2, 2),
        (3, 1),
        (5, 2),
    ]


def test_late_healthy_reading_shortens_failing_streak(stream):
    def make_pump_readings(pump_id, flag, *line_nos):
        return [
            {
                "line_no": n,
                "pump_id": pump_id,
                "maintenance_flag": flag,
                "vibration": n / 2,
            }
            for n in line_nos
        ]

    job = stream(
        PumpStatus,
        make_pump_readings(1, 1, 2, 4, 6, 8) + make_pump_readings(2, 2, 11, 12),
        make_pump_readings(1, 0, 5)
        + make_pump_readings(2, 1, 10)
        + make_pump_readings(2, None, 20),
        make_pump_readings(1, 0, 1)
        + make_pump_readings(1, 1, 3)
        + make_pump_readings(None, 1, 30),
    )
    assert collect_sorted_rows(job.result()) == [
        (1, 7, 5, 8, 4.0, 2, False),
        (2, 3, 3, 12, 6.0, 3, True),
    ]


def test_older_readout_does_not_overwrite_newer_readout(stream):
    def make_readout(line_no, vehicle_id, time_step):
        return {
            "line_no": line_no,
            "data_split": "train",
            "vehicle_id": vehicle_id,
            "time_step": time_step,
        }

    job = stream(
        TruckSnapshot,
        [make_readout(1, 1, 5.0), make_readout(2, 10**9, 5.0)],
        [
            make_readout(3, 1, 4.0),
            make_readout(4, 10**9, 5.0),
            make_readout(5, 1, math.inf),
        ],
    )
    assert collect_sorted_rows(job.result(), "vehicle_id", "line_no") == [
        (1, 1),
        (10**9, 4),
    ]


def test_source_summary_includes_late_rows(stream):
    row = {
        "measurement_id": 1,
        "source_system": "Pump",
        "ingested_at": START_TIME,
        "rpm": 1.0,
        "label_binary": 1,
    }
    job = stream(
        SourceSummary,
        [row, {"measurement_id": 2}],
        [{**row, "rpm": math.nan, "label_binary": 0}],
        [row, row],
    )
    summary = collect_sorted_rows(
        job.result(),
        "source_system",
        "ingest_date",
        "row_count",
        "has_rpm",
        "failure_rate",
    )
    assert summary == [
        (None, None, 1, 0, None),
        ("Pump", START_TIME.date(), 4, 3, 0.75),
    ]


def test_restart_ingests_only_new_pump_files(spark, tmp_path):
    initial_files = {
        "drop 1/pumps.csv": ["Pump_ID,Maintenance_Flag", "1,0", "1,0"],
        "drop 1/pumps.csv.bak": ["Pump_ID", "9"],
    }
    landing_dir = write_files(tmp_path / "landing", initial_files)
    PumpFileIngest(spark, str(tmp_path / "state")).catch_up(landing_dir)
    write_files(
        tmp_path / "landing",
        {"drop [2]/pumps.csv": ["Maintenance_Flag,RPM,Pump_ID", "2,5,3", "1,5,3.5"]},
    )
    job = crash_before_commit_and_restart(
        spark, PumpFileIngest, tmp_path / "state", [landing_dir]
    )
    stored_rows = collect_sorted_rows(
        job.result(), "folder", "pump_id", "rpm", "is_failing"
    )
    assert stored_rows == [
        ("drop 1", 1, None, False),
        ("drop 1", 1, None, False),
        ("drop [2]", 3, 5.0, True),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [
        ("drop [2]", "pumps.csv", "missing_value", "1,5,3.5", 1)
    ]


def test_pump_files_in_hidden_directories_are_ingested_once(spark, tmp_path):
    for pump_id, folder in enumerate(["_late", "a/.sync"]):
        landing_dir = write_files(
            tmp_path / "in",
            {f"{folder}/pumps.csv": ["Pump_ID,Maintenance_Flag", f"{pump_id},0"]},
        )
        stored_df = PumpFileIngest(spark, str(tmp_path / "state")).catch_up(landing_dir)
    assert collect_sorted_rows(stored_df, "folder", "pump_id") == [
        ("_late", 0),
        ("a/.sync", 1),
    ]


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        (CompressorWindows, 3),
        (LowPressureAlarms, 2),
        (PumpStatus, 1),
        (TruckSnapshot, 1),
    ],
)
def test_late_row_writes_only_incremental_changes_regardless_of_state_size(
    spark, tmp_path, kind, written
):
    def ingest_and_count_stored_rows(row_ids) -> int:
        id_columns = (
            "line_no",
            "pump_id",
            "vehicle_id",
            "time_step",
            "maintenance_flag",
        )
        rows = [
            make_reading(n, n * 900, lps=1.0) | dict.fromkeys(id_columns, n)
            for n in row_ids
        ]
        write_part_file(tmp_path / "in", kind.feeds[0], rows)
        kind(spark, str(tmp_path / "state")).catch_up(str(tmp_path / "in"))
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "state").rglob("*.parquet")
        )

    initial_count = ingest_and_count_stored_rows(range(1, 501))
    assert ingest_and_count_stored_rows([0]) - initial_count == written


def test_compaction_preserves_data_when_batch_is_replayed(stream):
    class CompactingPumpStatus(PumpStatus):
        compact_after = 2

    flags = {2: 1, 4: 1, 6: 1, 5: 0, 7: 1}
    job = stream(
        CompactingPumpStatus,
        *[
            [{"line_no": n, "pump_id": 1, "maintenance_flag": flag}]
            for n, flag in flags.items()
        ],
    )
    assert collect_sorted_rows(
        job.result(), "reading_count", "failing_count", "failing_streak"
    ) == [(5, 4, 2)]
    assert [len(table.batches()) for table in job.appended_tables()] == [2]
