"""Test profiling, scanning and loading CSV files on disk. All file contents, valid or malformed, are synthetic."""

from datetime import datetime

import pytest

from millwright.landing import profiles, scans
from millwright.landing.labels import count_readout_labels
from millwright.plans.csv_loads import CsvSources, load_csv
from millwright.sources import direct
from millwright.sources.files import list_files, read_lines
from millwright.warehouse import schema
from millwright.warehouse.store import Warehouse
from tests.building import write_files
from tests.comparing import collect_sorted_rows

MACHINE_HEADER = (
    "UDI,Product ID,Type,Air temperature [K],Process temperature [K],Rotational speed [rpm],Torque [Nm],"
    "Tool wear [min],Machine failure,TWF,HDF,PWF,OSF,RNF"
)
MACHINE_LINE = "1,M10001,M,298.1,308.6,1551,42.8,0,0,0,0,0,0,0"
SPECIAL_CHARS_FOLDER = "Hall Ö [east]/drop 1+2 100%"


@pytest.fixture(params=["128m", "64b"], ids=["whole files", "tiny splits"])
def any_split_size(request, configure):
    configure({"spark.sql.files.maxPartitionBytes": request.param})


def test_manifest_preserves_file_and_folder_names(spark, tmp_path):
    root = write_files(
        tmp_path / "in [box]",
        {
            f"{SPECIAL_CHARS_FOLDER}/My Labels.CSV": ["é"],
            "top.csv": ["x" * (131_072 - 1)],
        },
    )
    assert collect_sorted_rows(profiles.build_manifest(spark, root)) == [
        ("", "top.csv", 131_072, 0.12, True, False),
        (SPECIAL_CHARS_FOLDER, "My Labels.CSV", 3, 0.0, False, True),
    ]


def test_profiling_tolerates_missing_and_unreadable_files(spark, tmp_path):
    files = {
        "good.csv": ["\ufeff,b", "1,2", "3"],
        "blank.csv": ["", ""],
        "damaged.csv": ["a,b,c"],
        "notes.txt": ["x"],
    }
    root = write_files(tmp_path, files, line_end="\r\n")
    (tmp_path / ".damaged.csv.crc").write_bytes(b"crc\0\0\0\2\0" + b"\xff" * 4)
    report_df = profiles.profile_folder(
        spark, root, expected=["good.csv", "later/absent.csv"]
    )
    assert collect_sorted_rows(
        report_df,
        "file_name",
        "status",
        "row_count",
        "ragged_rows",
        "first_columns",
        "sample_values",
    ) == [
        ("absent.csv", "missing", None, None, None, None),
        ("blank.csv", "no_header", None, None, None, None),
        ("damaged.csv", "unreadable", None, None, None, None),
        ("good.csv", "ok", 2, 1, ["Unnamed: 0", "b"], ["1", "2"]),
    ]


def test_inferred_types_and_previews_are_independent_of_split_size(
    spark, tmp_path, any_split_size
):
    files = {"machines.csv": [""] * 70 + [MACHINE_HEADER] + [MACHINE_LINE] * 5}
    lines = read_lines(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(
        profiles.column_types(lines).groupBy("dtype").count()
    ) == [("float64", 3), ("int64", 9), ("str", 2)]
    first_fields_df = profiles.build_file_previews(lines).where("column_position = 0")
    assert collect_sorted_rows(
        first_fields_df, "record_no", "column_name", "field_text"
    ) == [(n, "UDI", "1") for n in (1, 2, 3)]


def test_machine_scan_resolves_columns_by_name_and_quarantines_malformed_lines(
    spark, tmp_path, any_split_size
):
    lines = [
        "TWF,Type,UDI,UDI",
        "NA,L, 7.0 ,8",
        "2,,x,8",
        "TWF,Type,UDI,UDI",
        "1,L",
        "1,L",
        '0," M",9,9,9',
    ]
    root = write_files(tmp_path / "in", {f"{SPECIAL_CHARS_FOLDER}/machines.csv": lines})
    quarantine_dir = str(tmp_path / "bad")
    cycles_df = scans.scan_machine_files(spark, root, quarantine_dir)
    assert collect_sorted_rows(
        cycles_df,
        "folder",
        "udi",
        "product_type",
        "twf_failure",
        "hdf_failure",
        "torque_nm",
    ) == [
        (SPECIAL_CHARS_FOLDER, None, None, True, False, None),
        (SPECIAL_CHARS_FOLDER, 7, "L", None, False, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_dir), "file_name", "reason", "line_text", "copies"
    ) == [
        ("machines.csv", "ragged_line", '0," M",9,9,9', 1),
        ("machines.csv", "ragged_line", "1,L", 2),
        ("machines.csv", "repeated_header", "TWF,Type,UDI,UDI", 1),
    ]


@pytest.mark.parametrize(("limit", "values"), [(1, [5.0]), (None, [5.0, None])])
def test_truck_scan_decodes_latin_1(spark, tmp_path, limit, values):
    files = {
        "test_operational_readouts.csv": [
            "1_ö,vehicle_id,459_8,note_1",
            "5,3,ogiltigt värde,7",
        ]
    }
    root = write_files(tmp_path / "in", files, encoding="latin-1")
    readouts_df = scans.scan_truck_files(
        spark, root, str(tmp_path / "bad"), sensor_limit=limit
    )
    assert collect_sorted_rows(readouts_df) == [
        ("", "test", 3, None, ["1_ö", "459_8"][:limit], values, 1)
    ]


def test_compressor_scan_quarantines_invalid_timestamps(spark, tmp_path):
    lines = [
        ",timestamp,TP2,COMP",
        "0, 2021-03-14 02:30:00 ,-0.012,1.0",
        "10,no clock,1,1",
    ]
    root = write_files(tmp_path / "in", {"compressor.csv": lines})
    quarantine_dir = str(tmp_path / "bad")
    assert collect_sorted_rows(
        scans.scan_compressor_files(spark, root, quarantine_dir)
    ) == [
        (
            "",
            datetime(2021, 3, 14, 2, 30),
            2021031402,
            [-0.012] + [None] * 6,
            [True] + [None] * 7,
        )
    ]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_dir), "reason", "line_text"
    ) == [("bad_time", lines[2])]


def test_readouts_without_valid_labels_default_to_healthy(spark, tmp_path):
    labels = {
        "usable": ["vehicle_id,class_label", "1,0", "2,3", "2,NA"],
        "header only": ["vehicle_id,class_label"],
        "other column": ["vehicle_id,grade", "1,3"],
    }
    files = {f"{folder}/Test_Labels.csv": lines for folder, lines in labels.items()}
    files |= {
        f"{folder}/test_operational_readouts.csv": ["vehicle_id", "1", "2", "3"]
        for folder in [*labels, "none"]
    }
    label_counts_df = count_readout_labels(
        read_lines(spark, write_files(tmp_path, files))
    )
    assert collect_sorted_rows(label_counts_df.drop("file_name")) == [
        ("header only", "Test_Labels.csv", True, 0, 3, 0),
        ("none", None, True, 0, 3, 0),
        ("other column", "Test_Labels.csv", True, 0, 3, 0),
        ("usable", "Test_Labels.csv", False, 1, 1, 2),
    ]


def test_all_feeds_load_from_one_landing_folder(spark, tmp_path):
    files = {
        "machines.csv": [MACHINE_HEADER, MACHINE_LINE],
        "compressor.csv": [
            ",timestamp,DV_eletric",
            "0,2020-02-01 00:00:10,1.0",
            "1,1970-01-01 00:00:00,0",
        ],
        "train_operational_readouts.csv": [
            "vehicle_id,time_step,171_0",
            "0,11.2,167",
            "1,4.5,",
        ],
        "train_tte.csv": [
            "vehicle_id,length_of_study_time_step,in_study_repair",
            "0,510.0,0",
        ],
        "test_operational_readouts.csv": ["time_step,vehicle_id", "1,5"],
        "test_labels.csv": ["vehicle_id,class_label", "5,4"],
    }
    root = write_files(
        tmp_path,
        {f"{SPECIAL_CHARS_FOLDER}/{name}": lines for name, lines in files.items()},
    )
    warehouse = Warehouse.temporary(spark)
    reports = load_csv(warehouse, CsvSources.under(root))
    assert [(report.written, report.dropped) for report in reports] == [
        (1, 0),
        (3, 0),
        (1, 1),
    ]
    assert collect_sorted_rows(
        warehouse.read(schema.FACT_MACHINE), "equipment_key", "torque_nm"
    ) == [(1, 42.8)]
    compressor_rows = collect_sorted_rows(
        warehouse.read(schema.FACT_COMPRESSOR),
        "equipment_key",
        "time_key",
        "dv_electric_signal",
    )
    assert compressor_rows == [(5, 2020020100, True)]
    truck_rows = collect_sorted_rows(
        warehouse.read(schema.FACT_TRUCK), "equipment_key", "time_step", "has_failed"
    )
    assert truck_rows == [(2, 1, True), (3, 11, False), (4, 5, None)]

    legacy_warehouse = Warehouse.temporary(spark)
    load_csv(
        legacy_warehouse,
        CsvSources(trucks=root, truck_split="train", legacy_labels=True),
    )
    assert collect_sorted_rows(
        legacy_warehouse.read(schema.FACT_TRUCK), "time_step", "has_failed"
    ) == [(5, True), (11, True)]


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_direct_read_assigns_each_line_to_exactly_one_split(
    spark, tmp_path, split_bytes
):
    (tmp_path / "_lines").write_bytes(
        b"\xef\xbb\xbfone\n\n\na longer line\nsix ch\nno line feed"
    )
    lines = direct.read_all_lines(
        list_files(spark, str(tmp_path)), split_bytes=split_bytes
    ).collect()
    ordered_lines = [
        line.value for line in sorted(lines, key=lambda line: line.split_start)
    ]
    assert ordered_lines == [
        b"one",
        b"",
        b"",
        b"a longer line",
        b"six ch",
        b"no line feed",
    ]


def test_truck_labels_join_only_to_readouts_in_same_folder(spark, tmp_path):
    files = {
        f"{day}/test_operational_readouts.csv": ["vehicle_id,time_step", f"5,{day}"]
        for day in (1, 2, 3, 4)
    }
    files |= {
        "1/test_labels.csv": ["vehicle_id,class_label", "5,0"],
        "1/test_labels.csv.bak": ["vehicle_id,class_label", "5,4"],
        "2/TEST_LABELS.csv": ["vehicle_id,class_label", "5,2"],
        "3/test-labelled.csv": ["vehicle_id,class_label", "5,0", "5,4,too long"],
    }
    warehouse = Warehouse.temporary(spark)
    load_csv(warehouse, CsvSources(trucks=write_files(tmp_path, files)))
    truck_rows = collect_sorted_rows(
        warehouse.read(schema.FACT_TRUCK), "time_step", "has_failed"
    )
    assert truck_rows == [(1, False), (2, True), (3, False), (4, None)]
    assert collect_sorted_rows(
        warehouse.read(schema.QUARANTINE), "origin", "record"
    ) == [("3/test-labelled.csv", "5,4,too long")]
