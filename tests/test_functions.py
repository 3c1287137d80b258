"""Test column expressions on edge cases. The malformed strings are synthetic."""

import csv
import json
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, to_json

from millwright.functions import bags, numbers, text, times
from millwright.functions.failures import FailureRules, first_failure_code
from millwright.sources.inputs import create_local_dataframe
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Provide a helper that checks a column function against {input: expected} cases, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def check_cases(column_fn, data_type, cases):
        input_df = create_local_dataframe(
            spark, list(enumerate(cases)), f"n int, value {data_type}"
        )
        results = [
            result
            for _, result in collect_sorted_rows(
                input_df.select("n", column_fn(col("value")))
            )
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return check_cases


def test_non_finite_values_become_null(check):
    check(
        numbers.finite,
        "double",
        {-1.5: -1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    )


def test_to_flag_maps_nonzero_to_true(check):
    check(
        numbers.to_flag,
        "double",
        {0.0: False, 1.0: True, -2.0: True, math.nan: None, None: None},
    )
    check(
        lambda value: numbers.to_flag(value, missing=True),
        "double",
        {0.0: False, math.nan: True, None: True},
    )


def test_decimals_are_parsed_strictly(check):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1.5E2": 150.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        ".",
        "1e",
        "1,5",
        "NA",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "0x10",
        "1d",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    check(numbers.parse_decimal, "string", valid | dict.fromkeys(invalid))


def test_integer_parsing_preserves_64_bit_precision(check):
    valid = {
        "17": 17,
        " 17.0 ": 17,
        "1.7e1": 17,
        "-0.0": 0,
        "0e99": 0,
        "1700e-2": 17,
        "9007199254740993.0": 2**53 + 1,
    }
    boundaries = {str(2**63 - 1): 2**63 - 1, f"{-(2**63)}.00": -(2**63)}
    invalid = [
        "17.5",
        "1." + "0" * 30 + "1",
        "1e-40",
        "1e999999999",
        "1e-999999999",
        str(2**63),
        f"{2**63}.0",
        "x",
        None,
    ]
    check(numbers.parse_whole, "string", valid | boundaries | dict.fromkeys(invalid))


def test_nearest_int_rounds_half_away_from_zero(check):
    cases = {
        4.4: 4,
        4.6: 5,
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        2147483647.4: 2**31 - 1,
    }
    check(
        numbers.nearest_int,
        "double",
        cases | dict.fromkeys([2147483647.5, -2147483648.5, math.nan]),
    )


def test_timestamps_are_parsed_strictly(check):
    dst_gap = {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}
    invalid = [
        "2021-02-29 00:00:00",
        "2021-03-14",
        "2021-3-14 02:30:00",
        "2021-03-14 24:00:00",
        "2021-03-14 02:30:00Z",
    ]
    check(times.parse_timestamp, "string", dst_gap | dict.fromkeys(invalid))


def test_calendar_hour_is_null_for_invalid_or_out_of_range_keys(check):
    valid = {2020010100: datetime(2020, 1, 1), 2024022923: datetime(2024, 2, 29, 23)}
    invalid = [
        2019123123,
        2027010100,
        2023022900,
        2024010124,
        2024000100,
        0,
        -2024010100,
        2**63 - 1,
    ]
    check(times.calendar_hour, "bigint", valid | dict.fromkeys(invalid))


def test_shifts_change_at_6_14_and_22(check):
    shifts = {
        5: "Night",
        6: "Morning",
        13: "Morning",
        14: "Afternoon",
        21: "Afternoon",
        22: "Night",
    }
    check(times.shift_of, "int", shifts)


def test_synthetic_timestamp_handles_large_offsets(check):
    cases = {0: 2024010100, 13: 2024010113, 9_999: 2025022015, 100_000_000: 13431121216}
    check(
        lambda offset: times.time_key(
            times.synthetic_timestamp(offset, timedelta(hours=1))
        ),
        "bigint",
        cases,
    )


def test_split_fields_matches_csv_module(check):
    rng = random.Random(0)
    fields = [
        "",
        "a",
        " b ",
        '"c,d"',
        '""',
        '"say ""hi"""',
        '""","',
        "é",
        '"' + "x," * 5000 + '"',
    ]
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(60)]
    check(
        text.split_fields, "string", {line: next(csv.reader([line])) for line in lines}
    )


def test_width_counts_code_points_without_trailing_spaces(check):
    check(
        text.stored_width,
        "string",
        {"M  ": 1, " M": 2, "🔧": 1, "M\t": 2, "": 0, None: None},
    )


def test_pack_sensors_preserves_keys_with_missing_values(spark):
    sensors_df = create_local_dataframe(
        spark, [(1.5, math.nan, None)], "s1_0 double, s1_1 double, s2_0 double"
    )
    packed_df = sensors_df.select(bags.pack_sensors(sensors_df.columns).alias("bag"))
    lookups = [("1_0", 1.5), ("1_0", None), ("1_1", None), ("9_9", None), ("9_9", 0)]
    assert json.loads(packed_df.select(to_json("bag")).first()[0]) == {
        "1_0": 1.5,
        "1_1": None,
        "2_0": None,
    }
    actual = packed_df.select(
        *[bags.sensor_equals("bag", key, value) for key, value in lookups]
    ).first()
    assert tuple(actual) == (True, False, True, False, False)


def test_failure_code_uses_first_true_flag(spark):
    flags_df = create_local_dataframe(
        spark,
        [(1, True, True), (2, None, True), (3, False, None)],
        "n int, a boolean, b boolean",
    )
    codes_df = flags_df.select(
        "n", first_failure_code({"TWF": col("a"), "OSF": col("b")})
    )
    assert collect_sorted_rows(codes_df) == [(1, "TWF"), (2, "OSF"), (3, None)]


def test_failure_rule_thresholds_are_configurable(spark):
    cycle_df = create_local_dataframe(
        spark,
        [(100, 50.0, "X")],
        "tool_wear_min bigint, torque_nm double, product_type string",
    )
    strict_rules = FailureRules(worn_minutes=(100, 120), max_strain={"X": 4999})
    assert tuple(
        cycle_df.select(FailureRules().tool_wear(), FailureRules().overstrain()).first()
    ) == (False, None)
    assert tuple(
        cycle_df.select(strict_rules.tool_wear(), strict_rules.overstrain()).first()
    ) == (True, True)
