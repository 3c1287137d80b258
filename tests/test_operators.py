"""Tests for the generic operators: correctness against plain Python and handling of key skew."""

import operator
import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from millwright.operators import slices
from millwright.operators.batches import split_into_ranges, take_first_rows
from millwright.operators.intervals import join_covering_spans, join_min_covering_span
from millwright.operators.iteration import iterate_until_converged
from millwright.operators.keyed import get_first_per_key, latest, join_lookup
from millwright.operators.runs import find_runs
from millwright.operators.slices import (
    MIN_SLICE_ROWS_SETTING,
    SLICE,
    Slices,
    assign_row_numbers,
)
from millwright.operators.statistics import compute_exact_median
from millwright.operators.timeseries import (
    forward_fill_on_grid,
    aggregate_trailing_window,
)
from millwright.sources.inputs import create_local_dataframe
from tests.comparing import assert_same_rows, collect_sorted_rows

KEYS = ["hot", "hot", "hot", "hot", None, "", "é", "z"]
SERIES_SCHEMA = "key string, place bigint, value bigint"


@pytest.fixture(
    params=["1", "20", "1000000"], ids=["many slices", "few slices", "one slice"]
)
def series(request, configure):
    """Return (key, place, value) rows with a unique sort position and many null or duplicate values."""
    configure({MIN_SLICE_ROWS_SETTING: request.param})
    rng = random.Random(3)
    return [
        (rng.choice(KEYS), position, rng.choice([None, 1, 1, 1, 1, 1, 5]))
        for position in range(-600, 600, 3)
    ]


def filter_series_values(series, key, predicate=lambda position: True):
    return [
        value
        for row_key, position, value in series
        if row_key == key and predicate(position) and value is not None
    ]


def test_scans_match_python_reference(spark, series):
    df = create_local_dataframe(spark, series, SERIES_SCHEMA)
    aggregations = {
        "position": slices.count_before(),
        "before": slices.sum_before("value"),
        "after": slices.sum_after("value"),
        "whole": slices.group_sum("value"),
        "highest": slices.max_before("value"),
        "previous": slices.last_before("value"),
        "following": slices.first_after("value"),
    }
    expected = []
    for key, position, _ in series:
        before = filter_series_values(series, key, position.__gt__)
        after = filter_series_values(series, key, position.__lt__)
        preceding_count = sum(
            other_key == key and other_position < position
            for other_key, other_position, _ in series
        )
        totals = sum(before), sum(after), sum(filter_series_values(series, key))
        neighbours = before[-1] if before else None, after[0] if after else None
        expected.append(
            (position, preceding_count, *totals, max(before, default=None), *neighbours)
        )
    assert (
        collect_sorted_rows(
            Slices.of(df, ["key"], ["place"]).scan(df, **aggregations),
            "place",
            *aggregations,
        )
        == expected
    )


def test_scan_result_is_independent_of_slice_boundaries(spark, series):
    df = create_local_dataframe(spark, series, SERIES_SCHEMA)
    sparse_df = df.where("place % 100 < 10")
    sparse_partitioner, other_partitioner = (
        Slices.of(sample_df, ["key"], ["place"])
        for sample_df in (sparse_df, df.where("key <> 'z'"))
    )
    scans = [
        partitioner.scan(sparse_df, previous=slices.last_before("value"))
        for partitioner in (sparse_partitioner, other_partitioner)
    ]
    assert collect_sorted_rows(scans[0], "place", "previous") == collect_sorted_rows(
        scans[1], "place", "previous"
    )


def test_rows_are_numbered_without_gaps(spark, series):
    numbered_df = assign_row_numbers(
        create_local_dataframe(spark, series, SERIES_SCHEMA).repartition(5),
        ["place"],
        "row_no",
        first=10,
    )
    assert collect_sorted_rows(numbered_df, "row_no", "place") == list(
        enumerate((position for _, position, _ in series), 10)
    )


@pytest.mark.parametrize("min_length", [1, 4])
def test_runs_are_merged_across_slices(spark, series, min_length):
    df = create_local_dataframe(spark, series, SERIES_SCHEMA).withColumn(
        "constant", lit(0).cast("long")
    )
    expected = []
    for key in set(KEYS):
        key_rows = [
            (position, value) for row_key, position, value in series if row_key == key
        ]
        for track_no, track in enumerate(
            [
                [row for row in key_rows if row[1] is not None],
                [(p, 0) for p, _ in key_rows],
            ]
        ):
            runs = [list(run) for _, run in groupby(track, operator.itemgetter(1))]
            expected += [
                (key, track_no, run[0][0], run[-1][0], len(run))
                for run in runs
                if len(run) >= min_length
            ]
    partitioner = Slices.of(df, ["key"], ["place"])
    runs_df = find_runs(
        df, partitioner, ["value", "constant"], operator.eq, min_length=min_length
    )
    run_bounds_df = runs_df.select(
        "key", "track_no", col("first.place").alias("from"), "last.place", "length"
    )
    assert_same_rows(collect_sorted_rows(run_bounds_df), expected)


def test_medians_are_exact(spark, series):
    values = [(key, float(position % 17)) for key, position, _ in series]
    counts_df = (
        create_local_dataframe(spark, values, "key string, value double")
        .groupBy("key", "value")
        .count()
    )
    medians_df = compute_exact_median(counts_df, ["key"], "value", "median")
    expected = [
        (key, statistics.median(v for row_key, v in values if row_key == key))
        for key in set(KEYS)
    ]
    assert_same_rows(collect_sorted_rows(medians_df), expected)


def test_hot_key_is_distributed_across_slices(spark):
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("id") % 500)
    )
    partitioner = Slices.of(df, ["key"], ["id"])
    assert (
        partitioner.assign(df).groupBy(SLICE).count().agg(F.max("count")).first()[0]
        < 4_500
    )
    assert not partitioner.has_hot_ties


def test_heavily_duplicated_rows_are_deduplicated_before_sorting(spark):
    df = spark.range(9_000).select(greatest("id", lit(3_000)).alias("id"))
    partitioner = Slices.of(df, [], ["id"])
    assert partitioner.has_hot_ties
    assert (
        partitioner.thin_out(df).count()
        == partitioner.first_of_ties(df).count()
        == 6_000
    )


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(100_000, numPartitions=8).withColumn(
        "key", expr("if(id % 10 > 0, 0, id)")
    )
    joined_df = join_lookup(
        facts_df, spark.range(1000).groupBy(col("id").alias("key")).count(), ["key"]
    )
    grouped_df = joined_df.groupBy("key", "id").sum("count")
    assert len(grouped_df.collect()) == 100_000
    assert "skew=true" in grouped_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_matches_narrower_key_types_but_not_null_keys(spark):
    df = create_local_dataframe(spark, [(1,), (None,)], "key int")
    lookup_df = create_local_dataframe(
        spark, [(1, "one"), (None, "none")], "key bigint, name string"
    )
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
    ]


def test_nulls_sort_first_when_selecting_one_row_per_key(spark):
    df = create_local_dataframe(
        spark,
        [("a", None, 1), ("a", 5, None), ("a", 2, 3), (None, None, 4)],
        SERIES_SCHEMA,
    )
    assert collect_sorted_rows(latest(df, ["key"], ["place"])) == [
        (None, None, 4),
        ("a", 5, None),
    ]
    assert collect_sorted_rows(get_first_per_key(df, ["key"], ["place"])) == [
        (None, None, 4),
        ("a", None, 1),
    ]


def test_interval_joins_match_covering_spans_at_boundaries(spark):
    rng = random.Random(5)
    boundaries = [
        hour * 3600 + offset
        for hour in range(5)
        for offset in (0, 1, 59, 60, 61, 1800, 3540, 3599)
    ]
    spans = [
        (rng.choice("ab"), rng.choice(boundaries), rng.choice(boundaries), span_id)
        for span_id in range(40)
    ]
    points = [
        (key, boundary + offset)
        for key in "abc"
        for boundary in boundaries[1:]
        for offset in (-1, 0, 7)
    ]
    covering_ids = [
        [
            span_id
            for span_key, start, end, span_id in spans
            if span_key == key and start <= second < end
        ]
        for key, second in points
    ]
    join_args = (
        create_local_dataframe(spark, points, "key string, second bigint"),
        create_local_dataframe(
            spark,
            spans,
            "key string, start_second bigint, end_second bigint, number int",
        ),
        ["key"],
        col("second"),
    )
    expected = list(zip(points, covering_ids, strict=True))
    assert_same_rows(
        collect_sorted_rows(join_min_covering_span(*join_args, "number")),
        [(*point, min(span_ids, default=None)) for point, span_ids in expected],
    )
    assert_same_rows(
        collect_sorted_rows(join_covering_spans(*join_args)),
        [(*point, span_id) for point, span_ids in expected for span_id in span_ids],
    )


def test_small_table_of_very_long_spans_is_not_broadcast(spark):
    points_df = spark.range(10**9).selectExpr("id % 100 AS key", "id AS second")
    plans = {}
    for length in (60, 10**9):
        spans_df = spark.range(100).selectExpr(
            "id AS key", "0L AS start_second", f"{length}L AS end_second", "id AS n"
        )
        joined_df = join_min_covering_span(
            points_df, spans_df, ["key"], col("second"), "n"
        )
        plans[length] = joined_df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plans[60]
    assert "BroadcastHashJoin" not in plans[10**9]


@pytest.fixture
def readings():
    """Return (key, second, value, unique ID) rows clustered around a six-hour bucket boundary."""
    rng = random.Random(7)
    return [
        (
            rng.choice("ab"),
            21_600 + rng.randint(-400, 400),
            rng.choice([None, 1, 2, 9]),
            n,
        )
        for n in range(90)
    ]


@pytest.mark.parametrize("length", [1, 7, 100])
def test_trailing_window_bounds_are_inclusive(spark, readings, length):
    expected = []
    for key, second, _, _ in readings:
        values = [
            v
            for k, s, v, _ in readings
            if k == key and second - length <= s <= second and v is not None
        ]
        expected.append(
            (
                key,
                second,
                sum(values) or None,
                min(values, default=None),
                max(values, default=None),
            )
        )
    aggregations = {
        agg_func.__name__: (agg_func, col("value"))
        for agg_func in (F.sum, F.min, F.max)
    }
    df = create_local_dataframe(spark, readings, f"{SERIES_SCHEMA}, n int")
    assert_same_rows(
        collect_sorted_rows(
            aggregate_trailing_window(df, ["key"], ["place"], length, aggregations)
        ),
        expected,
    )


@pytest.mark.parametrize(("step", "max_age"), [(10, 60), (7, 20), (30, 5)])
def test_grid_forward_fills_latest_row_until_max_age(spark, readings, step, max_age):
    expected = []
    for key in "ab":
        for grid_second in range(21_000 // step * step, 22_200, step):
            if recent_readings := [
                (s, n)
                for k, s, _, n in readings
                if k == key and 0 <= grid_second - s < max_age
            ]:
                expected.append((key, grid_second, max(recent_readings)[1]))
    grid_df = forward_fill_on_grid(
        create_local_dataframe(spark, readings, f"{SERIES_SCHEMA}, n int"),
        ["key"],
        "place",
        "n",
        step,
        max_age,
    )
    assert collect_sorted_rows(grid_df, "key", "grid_second", "n") == expected


@pytest.mark.parametrize("ids", [[], [4], [-(2**63), 0, 1, 2**63 - 1], list(range(10))])
def test_range_batches_contain_every_row_once_in_order(spark, ids):
    batches = split_into_ranges(
        create_local_dataframe(spark, [(n,) for n in ids], "id bigint"), "id", 3
    )
    assert [
        n for batch_df in batches.values() for (n,) in collect_sorted_rows(batch_df)
    ] == ids


@pytest.mark.parametrize("count", [5, 10_001, 50_000])
def test_take_first_rows_limits_by_rank_not_value(spark, count):
    first_rows_df = take_first_rows(spark.range(0, 36_000, 3), "id", count)
    assert tuple(first_rows_df.agg(F.count("*"), F.max("id")).first()) == (
        min(count, 12_000),
        min(count, 12_000) * 3 - 3,
    )


def test_iterates_until_all_groups_converge(spark):
    def halve(state_df):
        return state_df.withColumn("n", col("n") / 2).withColumn(
            "settled", col("n") < 2
        )

    initial_df = create_local_dataframe(
        spark, [(1.5, True), (2.5, False), (14.0, False)], "n double, settled boolean"
    )
    assert collect_sorted_rows(iterate_until_converged(initial_df, halve, 3)) == [
        (1.25,),
        (1.5,),
        (1.75,),
    ]
    with pytest.raises(RuntimeError, match="not settled"):
        iterate_until_converged(initial_df, halve, 2)
