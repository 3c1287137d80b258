"""Test statistical model fits and sketches against brute-force reference implementations."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, floor, lit, sequence

from millwright.analytics.estimates import (
    estimate_activity_by_period,
    build_monthly_sketches,
    estimate_sensor_quantiles,
)
from millwright.feeds.compressors import get_distinct_readings
from millwright.models.baselines import (
    BASELINE_SENSORS,
    compute_sigma_clipped_stats,
    compressor_clipped_baseline,
)
from millwright.models.lifetimes import fit_truck_weibull, fit_weibull
from millwright.models.operating_modes import cluster_compressor_modes, fit_k_means
from millwright.models.pump_boundary import fit_pump_logistic, fit_ridge_logistic
from millwright.models.usage_patterns import compute_covariance, truck_usage_components
from millwright.sources.inputs import read_input, create_local_dataframe
from millwright.sources.schemas import (
    COMPRESSOR_ANALOG,
    PUMP_MEASURES,
    TRUCK_HISTOGRAMS,
    UNIFIED_FEATURES,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(params=["typical", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def get_finite_rows(df, *columns):
    values = np.array(collect_sorted_rows(df, *columns), dtype=float)
    return values[np.isfinite(values).all(axis=1)]


def standardise(values, ddof):
    has_variance = values.min(axis=0) < values.max(axis=0)
    return np.where(
        has_variance,
        (values - values.mean(axis=0))
        / np.where(has_variance, values.std(axis=0, ddof=ddof), 1),
        0,
    )


def test_k_means_matches_lloyds_algorithm(spark, data_dir):
    raw_df = read_input(spark, data_dir, "compressor_readings")
    points = get_finite_rows(
        get_distinct_readings(raw_df, *COMPRESSOR_ANALOG), *COMPRESSOR_ANALOG
    )
    scaled, labels = standardise(points, ddof=0), np.digitize(points[:, -1], [1, 5])
    for _ in range(50):
        cluster_ids = np.unique(labels)
        labels = cluster_ids[
            np.argmin(
                [
                    ((scaled - scaled[labels == n].mean(axis=0)) ** 2).sum(axis=1)
                    for n in cluster_ids
                ],
                axis=0,
            )
        ]
    expected = [
        (n, (labels == n).sum(), *points[labels == n].mean(axis=0))
        for n in np.unique(labels)
    ]
    assert_same_rows(
        collect_sorted_rows(cluster_compressor_modes(spark, data_dir)), expected
    )


def test_k_means_breaks_ties_by_lowest_id_and_drops_empty_clusters(spark):
    points_df = create_local_dataframe(
        spark, [(-1.0, 7.0), (1.0, 7.0), (0.0, 7.0)], "x double, constant double"
    )
    assert collect_sorted_rows(fit_k_means(points_df, (col("x") == 0).cast("int"))) == [
        (0, 3, 0.0, 7.0)
    ]


def clipped(values, max_passes):
    inliers, passes = values, 0
    while (
        passes < max_passes
        and np.ptp(inliers)
        and (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers, passes = inliers[~is_outlier], passes + 1
    return (
        len(values),
        len(inliers),
        passes,
        inliers.mean(),
        inliers.std(ddof=1) if len(inliers) > 1 else None,
    )


def test_compressor_sensor_baselines_match_reference(spark, data_dir):
    readings_pdf = get_distinct_readings(
        read_input(spark, data_dir, "compressor_readings"), *BASELINE_SENSORS
    ).toPandas()
    sensor_groups = (
        readings_pdf.melt("compressor_id", list(BASELINE_SENSORS))
        .dropna()
        .groupby(["compressor_id", "variable"])
    )
    expected = [
        (*key, *clipped(group.value.to_numpy(), 50)) for key, group in sensor_groups
    ]
    assert_same_rows(
        collect_sorted_rows(compressor_clipped_baseline(spark, data_dir)), expected
    )


def test_sigma_clipping_matches_reference(spark):
    groups = {
        "spiky": np.append(
            np.random.default_rng(0).normal(size=200).round(1), [9.0, 1e4, -1e9]
        ),
        "never settles": np.append(np.zeros(100), 4.0 ** np.arange(12)),
        "flat after one pass": np.append(np.full(40, 0.1), 5.0),
        "single": np.array([2.0]),
    }
    expected = [(name, *clipped(values, 4)) for name, values in groups.items()]
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    values = create_local_dataframe(spark, rows, "name string, value double")
    baselines_df = compute_sigma_clipped_stats(values, ["name"], max_passes=4)
    assert_same_rows(collect_sorted_rows(baselines_df), expected)


def test_sigma_clipping_removes_outliers_whose_squares_overflow(spark):
    rows = [
        (str(outlier), value)
        for outlier in (1e200, -1.7e308)
        for value in [8.0, 9.0] * 20 + [8.5, outlier]
    ]
    baselines_df = compute_sigma_clipped_stats(
        create_local_dataframe(spark, rows, "name string, value double"), ["name"]
    )
    assert_same_rows(
        collect_sorted_rows(baselines_df.drop("name")), [(42, 41, 1, 8.5, 0.5)] * 2
    )


def test_sigma_clipping_job_count_does_not_scale_with_passes(spark):
    rows = [
        ("unit", float(value))
        for value in np.append(np.zeros(100), 100.0 ** np.arange(12))
    ]
    values = create_local_dataframe(spark, rows, "name string, value double")
    sc = spark.sparkContext

    def count_spark_jobs(passes):
        sc.setLocalProperty("spark.jobGroup.id", f"clipping in {passes} passes")
        try:
            assert collect_sorted_rows(
                compute_sigma_clipped_stats(values, ["name"], max_passes=passes),
                "rounds",
            ) == [(passes,)]
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"clipping in {passes} passes"))

    assert count_spark_jobs(8) < 2 * count_spark_jobs(1)


@pytest.mark.parametrize("block_size", [1, 16])
def test_sigma_clipping_is_exact_for_multi_block_groups(spark, block_size):
    rng = np.random.default_rng(0)
    groups = {
        "heavy tails": rng.standard_t(2, 1000).round(2),
        "far from zero": np.append(rng.normal(1e6, 1, 300), [0.0, 1e6 + 9]),
        "never settles": np.append(np.zeros(100), -(100.0 ** np.arange(40))),
        "exactly on the limits": np.append(np.full(17, 5.0), [2.0, 8.0]),
        "single": np.array([2.0]),
    }
    expected = [(name, *clipped(values, 5)) for name, values in groups.items()]
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    values = create_local_dataframe(spark, rows, "name string, value double")
    assert_same_rows(
        collect_sorted_rows(
            compute_sigma_clipped_stats(
                values, ["name"], max_passes=5, block_size=block_size
            )
        ),
        expected,
    )


def fit_weibull_by_bisection(durations, repaired):
    scaled = durations / durations.max()
    low = 1e-4
    high = 1e7
    for _ in range(200):
        shape = np.sqrt(low * high)
        residual = (
            np.average(np.log(scaled), weights=scaled**shape)
            - 1 / shape
            - np.log(scaled[repaired]).mean()
        )
        low, high = (shape, high) if residual < 0 else (low, shape)
    scale = durations.max() * ((scaled**shape).sum() / repaired.sum()) ** (1 / shape)
    return shape, scale, scale * (-np.log(0.9)) ** (1 / shape)


def test_weibull_fit_maximises_censored_likelihood(spark):
    rng = np.random.default_rng(1)
    fittable = {
        "wearing": (rng.weibull(3, 80) * 200, rng.random(80) < 0.4),
        "early failures": (rng.weibull(0.3, 50) * 1e6, rng.random(50) < 0.9),
        "nearly equal": (np.array([500.0, 500.1, 20.0]), np.array([True, True, False])),
        "long survivors": (np.array([1.0, 1.001, *[1e3] * 30]), np.arange(32) < 2),
    }
    unfittable = {
        "one length": ([5.0, 5.0, 9.0], [True, True, False]),
        "no repairs": ([1.0, 2.0], [False, False]),
    }
    rows, expected = [], []
    for name, (durations, repaired) in (fittable | unfittable).items():
        rows += [
            (name, float(duration), bool(flag))
            for duration, flag in zip(durations, repaired, strict=True)
        ]
        fit = (
            fit_weibull_by_bisection(durations, repaired)
            if name in fittable
            else (None, None, None)
        )
        expected.append((name, len(durations), sum(repaired), *fit))
    fleet_df = create_local_dataframe(
        spark, rows, "category string, study_length double, repaired boolean"
    )
    assert_same_rows(collect_sorted_rows(fit_weibull(fleet_df)), expected)


def test_truck_weibull_fit_matches_reference_per_category(spark, data_dir):
    specs = collect_sorted_rows(
        read_input(spark, data_dir, "truck_specs"), "line_no", "vehicle_id", "spec_0"
    )
    categories = {
        vehicle: category for _, vehicle, category in specs if vehicle is not None
    }
    outcomes = {
        vehicle: outcome
        for _, vehicle, *outcome in collect_sorted_rows(
            read_input(spark, data_dir, "truck_repairs")
        )
    }
    trucks_by_category = defaultdict(list)
    for vehicle, (duration, flag) in outcomes.items():
        if (
            categories.get(vehicle) is not None
            and flag is not None
            and 0 < (duration or 0) < np.inf
        ):
            trucks_by_category[categories[vehicle]].append((duration, flag != 0))
    expected = []
    for category, trucks in trucks_by_category.items():
        durations, repaired = map(np.array, zip(*trucks, strict=True))
        fit = (
            fit_weibull_by_bisection(durations, repaired)
            if len(set(durations[repaired])) > 1
            else (None, None, None)
        )
        expected.append((category, len(trucks), repaired.sum(), *fit))
    assert_same_rows(collect_sorted_rows(fit_truck_weibull(spark, data_dir)), expected)


def test_logistic_fit_converges_to_zero_gradient(spark, data_dir):
    rows = get_finite_rows(
        read_input(spark, data_dir, "pump_readings"), *PUMP_MEASURES, "maintenance_flag"
    )
    fitted = {
        term: (weight, count)
        for term, weight, count in collect_sorted_rows(
            fit_pump_logistic(spark, data_dir)
        )
    }
    weights, counts = np.array(
        [fitted[term] for term in (*PUMP_MEASURES, "intercept")]
    ).T
    design_matrix = np.column_stack(
        [standardise(rows[:, :-1], ddof=1), np.ones(len(rows))]
    )
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - (rows[:, -1] != 0)
    assert (
        np.abs(
            design_matrix.T @ residuals / len(rows) + 0.01 * np.append(weights[:-1], 0)
        ).max()
        < 1e-10
    )
    assert set(counts) == {len(rows)}


def test_logistic_fit_handles_separable_data_and_requires_both_classes(spark):
    separable_df = create_local_dataframe(
        spark, [(float(x), float(x > 8)) for x in range(10)], "x double, label double"
    )
    assert (
        fit_ridge_logistic(separable_df, ["x"], "label")
        .where("term = 'x'")
        .first()
        .coefficient
        > 1
    )
    assert fit_ridge_logistic(separable_df.where("label = 0"), ["x"], "label").isEmpty()


def test_usage_components_match_svd(spark, data_dir):
    bins = get_finite_rows(
        read_input(spark, data_dir, "truck_readouts"), *TRUCK_HISTOGRAMS[397]
    )
    bins = bins[(bins.min(axis=1) >= 0) & (bins.sum(axis=1) > 0)]
    proportions = bins / bins.sum(axis=1, keepdims=True)
    _, singular_values, components = np.linalg.svd(
        proportions - proportions.mean(axis=0), full_matrices=False
    )
    expected = [
        (i + 1, bin_no, loading, singular_values[i] ** 2 / (singular_values**2).sum())
        for i, component in enumerate(components[:3])
        for bin_no, loading in enumerate(
            component * np.sign(component[np.abs(component).argmax()])
        )
    ]
    assert_same_rows(
        collect_sorted_rows(truck_usage_components(spark, data_dir)), expected
    )


def test_covariance_is_none_for_identical_rows(spark):
    assert (
        compute_covariance(
            create_local_dataframe(spark, [(0.1, 0.7)] * 30, "a double, b double")
        )
        is None
    )


def test_quantile_estimates_are_within_rank_error_bound(spark, data_dir):
    history_df = read_input(spark, data_dir, "sensor_history")
    jitter = explode(sequence(lit(1), lit(20)))
    history_df = history_df.withColumn("jitter", jitter).withColumn(
        "rpm", col("rpm") + col("jitter") / 100
    )
    values = defaultdict(list)
    for source, *features in history_df.select(
        "source_system", *UNIFIED_FEATURES
    ).toLocalIterator():
        for feature, value in zip(UNIFIED_FEATURES, features, strict=True):
            if (
                source in ("AI4I", "MetroPT3", "Pump")
                and value is not None
                and np.isfinite(value)
            ):
                values[source, feature].append(value)
    estimates = collect_sorted_rows(estimate_sensor_quantiles(history_df))
    assert len(estimates) == 5 * len(values)
    for source, feature, percentile, count, estimate in estimates:
        ranks = np.flatnonzero(np.sort(values[source, feature]) == estimate) + 1
        assert count == len(values[source, feature])
        assert np.abs(ranks - percentile * count / 100).min() <= 0.001 * count + 1


def test_distinct_count_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    time_key = lit([2020010100, 2020010101, 2020020100, 2021010100, 2021023000])[
        col("id") % 5
    ]
    history_df = spark.range(250_000).select(
        floor(col("id") / 5).alias("equipment_key"), time_key.alias("time_key")
    )
    hours_per_unit = {
        "2020-01": 2,
        "2020-02": 1,
        "2021-01": 1,
        "2020": 3,
        "2021": 1,
        "all": 4,
    }
    estimates = collect_sorted_rows(
        estimate_activity_by_period(build_monthly_sketches(history_df))
    )
    assert [row[0] for row in estimates] == sorted(hours_per_unit)
    for period, row_count, units, unit_hours in estimates:
        assert row_count == 50_000 * hours_per_unit[period]
        assert (units, unit_hours) == pytest.approx((50_000, row_count), rel=0.05)
    estimates_with_duplicates = collect_sorted_rows(
        estimate_activity_by_period(
            build_monthly_sketches(history_df.union(history_df).repartition(3))
        )
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]
