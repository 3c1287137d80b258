"""Truck usage analytics based on cumulative counters and histograms."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    col,
    count,
    explode,
    get,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    zip_with,
)

from millwright.feeds.trucks import (
    BAG_SENSORS,
    get_latest_records,
    deduplicate_readouts,
    histogram_total,
    slice_by_time_step,
    with_numeric_sensors,
)
from millwright.functions.bags import has_sensor, pack_sensors, sensor_equals
from millwright.functions.columns import name_at
from millwright.functions.numbers import finite, finite_array, finite_columns
from millwright.operators.keyed import join_lookup
from millwright.operators.slices import last_before
from millwright.scratch import materialize
from millwright.sources.inputs import read_input, read_inputs
from millwright.sources.schemas import TRUCK_COUNTERS, TRUCK_HISTOGRAMS, TRUCK_SPECS

_DRIFT_TOLERANCE = 1e-9


def enrich_readouts(
    readouts: DataFrame, specs: DataFrame, repairs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one row per readout, with sensor arrays and the truck's latest specification, label and repair outcome."""
    join_keys = ["vehicle_id", "data_split"]
    sensor_arrays = [
        finite_array(*TRUCK_COUNTERS).alias("counters"),
        *[
            finite_array(*bins).alias(f"hist_{family}")
            for family, bins in TRUCK_HISTOGRAMS.items()
        ],
    ]
    packed = with_numeric_sensors(readouts).select(
        "line_no",
        "data_split",
        "vehicle_id",
        finite("time_step").alias("time_step"),
        *sensor_arrays,
    )
    latest_specs = get_latest_records(specs, join_keys).select(
        *join_keys, array(*TRUCK_SPECS).alias("specs")
    )
    # Joining the two small tables first saves one shuffle of the wide readouts.
    enriched = join_lookup(
        packed,
        latest_specs.join(get_latest_records(labels, join_keys), join_keys, "full"),
        join_keys,
    )
    return join_lookup(enriched, get_latest_records(repairs), ["vehicle_id"]).select(
        *packed.columns,
        "specs",
        "class_label",
        *finite_columns("length_of_study_time_step"),
        "in_study_repair",
    )


def search_bags(bags: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Evaluate named predicates in one pass, returning the match count and first matching line per predicate and truck."""
    matching_names = array_compact(
        array(*[when(predicate, name) for name, predicate in predicates.items()])
    )
    return (
        bags.select(
            explode(matching_names).alias("search_name"), "vehicle_id", "line_no"
        )
        .groupBy("search_name", "vehicle_id")
        .agg(count("*").alias("hit_count"), F.min("line_no").alias("first_line_no"))
    )


def compute_counter_rates(readouts: DataFrame) -> DataFrame:
    """Compute the increase from the previous value, and its rate, per truck, counter and readout.

    A decrease is treated as a counter reset to zero.
    """
    counters = deduplicate_readouts(readouts, *finite_columns(*TRUCK_COUNTERS))

    def build_sample_struct(counter: str) -> Column:
        reading = col(counter)
        return when(
            reading.isNotNull(),
            struct(col("time_step").alias("step"), reading.alias("value")),
        )

    prev_sample_cols = {
        f"before_{counter}": last_before(build_sample_struct(counter))
        for counter in TRUCK_COUNTERS
    }
    changes = arrays_zip(
        array(*TRUCK_COUNTERS).alias("value"), array(*prev_sample_cols).alias("before")
    )
    value = col("change.value")
    prev_sample = col("change.before")
    elapsed = col("time_step") - prev_sample["step"]
    was_reset = value < prev_sample["value"]
    increase = when(was_reset, value).otherwise(value - prev_sample["value"])
    return (
        slice_by_time_step(readouts)
        .scan(counters, **prev_sample_cols)
        .select(
            "vehicle_id",
            "line_no",
            "time_step",
            posexplode(changes).alias("sensor_no", "change"),
        )
        .where(value.isNotNull() & prev_sample.isNotNull())
        .select(
            "vehicle_id",
            name_at(TRUCK_COUNTERS, "sensor_no").alias("sensor"),
            "line_no",
            "time_step",
            elapsed.alias("elapsed"),
            increase.alias("increase"),
            (increase / elapsed).alias("rate"),
            was_reset.alias("was_reset"),
        )
    )


def compute_histogram_drift(readouts: DataFrame) -> DataFrame:
    """Compute the total variation distance between the first and last complete readout per truck and histogram."""
    histograms = array(
        *[
            struct(array(*bins).alias("bins"), histogram_total(bins).alias("total"))
            for bins in TRUCK_HISTOGRAMS.values()
        ]
    )
    complete_histograms = (
        deduplicate_readouts(
            with_numeric_sensors(readouts), histograms.alias("histograms")
        )
        .select(
            "vehicle_id",
            "time_step",
            posexplode("histograms").alias("family_no", "histogram"),
        )
        .where(col("histogram.total").isNotNull())
    )
    differences = zip_with(
        "first.bins",
        "last.bins",
        lambda first_count, last_count: F.abs(
            first_count / col("first.total") - last_count / col("last.total")
        ),
    )
    drift = col("distance")
    return (
        complete_histograms.groupBy(
            "vehicle_id",
            get(lit(list(TRUCK_HISTOGRAMS)), col("family_no")).alias("family"),
        )
        .agg(
            count("*").alias("readout_count"),
            F.min("time_step").alias("first_step"),
            F.max("time_step").alias("last_step"),
            min_by("histogram", "time_step").alias("first"),
            max_by("histogram", "time_step").alias("last"),
        )
        .where(col("readout_count") > 1)
        .withColumn(
            "distance", aggregate(differences, lit(0.0), lambda acc, x: acc + x) / 2
        )
        .withColumn(
            "drift",
            when(drift < _DRIFT_TOLERANCE, 0.0).otherwise(least(drift, lit(1.0))),
        )
        .drop("first", "last", "distance")
    )


def assemble_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the truck readouts with specifications, repairs and labels, grouping histogram bins into arrays."""
    return enrich_readouts(
        *read_inputs(
            spark,
            data_dir,
            "truck_readouts",
            "truck_specs",
            "truck_repairs",
            "truck_labels",
        )
    )


def search_sensor_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the fleet's sensor bags and search them by key and by key-value pair."""
    readouts = read_input(spark, data_dir, "truck_readouts").dropna(subset="vehicle_id")
    bags = materialize(
        readouts.select(
            "vehicle_id", "line_no", pack_sensors(BAG_SENSORS).alias("bag")
        ),
        "bags",
    )
    predicates = {
        "has_167_0": has_sensor("bag", "167_0"),
        "has_459_8": has_sensor("bag", "459_8"),
        "167_9_is_zero": sensor_equals("bag", "167_9", 0),
        "666_0_is_null": sensor_equals("bag", "666_0", None),
    }
    return search_bags(bags, predicates)


def truck_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the cumulative, irregularly sampled truck counters into usage rates."""
    return compute_counter_rates(read_input(spark, data_dir, "truck_readouts"))


def truck_histogram_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each truck's usage histograms over its lifetime."""
    return compute_histogram_drift(read_input(spark, data_dir, "truck_readouts"))
