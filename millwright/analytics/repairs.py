"""Sensor ranking, repair rates and survival analysis for truck component repairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    log1p,
    try_divide,
    when,
)

from millwright.feeds.trucks import (
    get_latest_records,
    has_readout_key,
    get_lifetimes,
    with_numeric_sensors,
)
from millwright.operators.keyed import latest
from millwright.operators.slices import Slices, sum_after, sum_before
from millwright.operators.statistics import rank_by_deviation
from millwright.scratch import checkpoint
from millwright.sources.inputs import read_input, read_inputs
from millwright.sources.schemas import TRUCK_SENSORS, TRUCK_SPECS


def rank_sensors(readouts: DataFrame, repairs: DataFrame) -> DataFrame:
    """Rank the sensors by how far repaired trucks deviate from unrepaired ones at their latest readout."""
    valid_readouts = with_numeric_sensors(readouts).where(has_readout_key())
    latest_readouts = latest(valid_readouts, ["vehicle_id"], ["time_step", "line_no"])
    return rank_by_deviation(
        latest_readouts.join(get_lifetimes(repairs), "vehicle_id"),
        TRUCK_SENSORS,
        "repaired",
    )


def compute_repair_rates(specs: DataFrame, repairs: DataFrame) -> DataFrame:
    """Compute repairs per truck and per 1,000 steps, and ``lift`` over the fleet rate, by spec and category."""
    fleet = get_lifetimes(repairs).join(get_latest_records(specs), "vehicle_id")
    fleet_rate = fleet.agg(avg(col("repaired").cast("int"))).scalar()
    vehicle_count = count("*")
    repair_count = count_if("repaired")
    return (
        fleet.unpivot(
            ["study_length", "repaired"], list(TRUCK_SPECS), "spec_name", "category"
        )
        .groupBy("spec_name", "category")
        .agg(
            vehicle_count.alias("vehicle_count"),
            repair_count.alias("repair_count"),
            (repair_count / vehicle_count).alias("repair_rate"),
            (1000 * repair_count / F.sum("study_length")).alias(
                "repairs_per_1000_steps"
            ),
        )
        .withColumn("lift", try_divide("repair_rate", fleet_rate))
    )


def compute_survival_curve(repairs: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival and Nelson-Aalen cumulative hazard at each distinct study length."""
    by_length = get_lifetimes(repairs).groupBy(col("study_length").alias("time_step"))
    exit_counts = checkpoint(
        by_length.agg(
            count_if("repaired").alias("repairs"),
            count_if(~col("repaired")).alias("censored"),
        )
    )
    slices = Slices.of(exit_counts, [], ["time_step"])
    total_exits = col("repairs") + col("censored")
    at_risk = slices.scan(exit_counts, outliving=sum_after(total_exits)).withColumn(
        "at_risk", total_exits + col("outliving")
    )

    hazard = col("repairs") / col("at_risk")
    hazard_term = _to_fixed_point(hazard)
    log_term = _to_fixed_point(log1p(-hazard))
    survival = when(hazard < 1, exp(col("log_before") + log_term)).otherwise(0.0)
    return slices.scan(
        at_risk, hazard_before=sum_before(hazard_term), log_before=sum_before(log_term)
    ).select(
        "time_step",
        "at_risk",
        "repairs",
        "censored",
        survival.alias("survival"),
        (col("hazard_before") + hazard_term).cast("double").alias("cumulative_hazard"),
    )


def _to_fixed_point(term: Column) -> Column:
    """Cast to decimal, as order-dependent sums of doubles could make the curve rise slightly at slice boundaries."""
    return term.cast("decimal(26,23)")


def rank_truck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all truck sensors by how well they separate repaired trucks from healthy ones."""
    return rank_sensors(
        *read_inputs(spark, data_dir, "truck_readouts", "truck_repairs")
    )


def repair_rate_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repair rates across the trucks' specification categories."""
    return compute_repair_rates(
        *read_inputs(spark, data_dir, "truck_specs", "truck_repairs")
    )


def truck_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of trucks still unrepaired at each age, accounting for right censoring."""
    return compute_survival_curve(read_input(spark, data_dir, "truck_repairs"))
