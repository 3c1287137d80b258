"""End-to-end CLI tests, from file ingestion to the final report."""

import pytest

from millwright.cli import main
from millwright.jobs import JOBS
from tests.building import write_files, write_part_file
from tests.comparing import collect_sorted_rows

PUMP_FILE = {
    "drop 1/pumps.csv": ["Pump_ID,Temperature,Maintenance_Flag", "2,127.5,1", "4,NA,0"]
}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a helper that runs a CLI command, asserts success and returns the output rows."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        assert main([*map(str, args), "--output", output_path], spark) == 0
        return collect_sorted_rows(spark.read.parquet(output_path))

    return run_command


def test_warehouse_lifecycle(run, tmp_path):
    warehouse_args = ["--warehouse", tmp_path / "warehouse", "--namespace", "cli_test"]
    assert ("dim_equipment", 2) in run("create", *warehouse_args)
    landing_dir = write_files(tmp_path / "landing", PUMP_FILE)
    assert ("table_rows", "fact_pump", 2) in run(
        "load-csv", "--pumps", landing_dir, *warehouse_args
    )
    assert run("consolidate", "--drop-sources", *warehouse_args) == [
        ("Pump", 2, 1, 0, 0, 0.5)
    ]
    assert ("equipment_with_readings", "Pump", 2) in run("verify", *warehouse_args)
    assert any("/fact_pump/" in folder for (folder,) in run("unused", *warehouse_args))
    assert run("audit", *warehouse_args) == []
    assert {count for _, count in run("reset", *warehouse_args)} == {0}
    assert run("reset", "--drop-namespace", *warehouse_args) == []


def test_calendar_reports_range_and_sample_hours(run, tmp_path):
    warehouse_args = [
        "--warehouse",
        tmp_path / "warehouse",
        "--namespace",
        "cli_calendar",
    ]
    run("create", *warehouse_args)
    expected_range = (
        61_368,
        2020,
        2026,
        2020010100,
        2026123123,
        "2020-01-01 00:00:00",
        "2026-12-31 23:00:00",
    )
    assert run("calendar", *warehouse_args) == [expected_range]
    hours = run("calendar", "--sample", 7, *warehouse_args)
    assert hours[5:] == [
        (2020010105, "2020-01-01 05:00:00", "Night"),
        (2020010106, "2020-01-01 06:00:00", "Morning"),
    ]


def test_load_csv_fails_when_no_file_matches_glob(spark, tmp_path, caplog):
    source_args = [
        "--pumps",
        write_files(tmp_path / "in", PUMP_FILE),
        "--pump-files",
        "pump_*.csv",
    ]
    assert (
        main(
            [
                "load-csv",
                *source_args,
                "--warehouse",
                str(tmp_path / "w"),
                "--namespace",
                "cli_unmatched",
            ],
            spark,
        )
        == 1
    )
    assert "matches pump_*.csv" in caplog.text


def test_failed_load_returns_nonzero_exit_code(spark, tmp_path):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--namespace",
        "cli_failure",
    ]
    assert (
        main(["load", "--input", str(tmp_path / "absent"), *warehouse_args], spark) == 1
    )


@pytest.mark.parametrize(
    ("report", "row_count"),
    [("files", 1), ("manifest", 1), ("preview", 6), ("types", 3), ("drift", 1)],
)
def test_profile_report_row_counts(run, tmp_path, report, row_count):
    assert (
        len(run("profile", write_files(tmp_path, PUMP_FILE), "--report", report))
        == row_count
    )


def test_stream_processes_available_files(run, tmp_path):
    write_part_file(
        tmp_path / "inbox",
        "pump_readings",
        [{"line_no": 5, "pump_id": 1, "maintenance_flag": 1}],
    )
    status = run(
        "stream",
        "pump-status",
        "--inbox",
        tmp_path / "inbox",
        "--state",
        tmp_path / "state",
    )
    assert status == [(1, 1, 1, 5, None, 1, False)]


def test_lists_jobs_and_prints_job_output(spark, data_dirs, capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    assert all(name in listing for name in JOBS)
    assert main(["run", "source_summary", "--input", data_dirs["typical"]], spark) == 0
    assert "failure_rate" in capsys.readouterr().out
