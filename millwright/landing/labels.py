"""Match each truck readout file to its label file and apply the labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    left,
    lit,
    lower,
    sequence,
    transform,
    trim,
    when,
)

from millwright.feeds.trucks import READOUT_FILE_SUFFIX
from millwright.functions.columns import is_true
from millwright.landing.profiles import is_label_file
from millwright.landing.scans import split_of_readout_file
from millwright.operators.keyed import get_first_per_key, join_lookup
from millwright.scratch import materialize
from millwright.sources.csv_records import CsvColumn, read_records
from millwright.sources.files import FILE_KEY
from millwright.sources.inputs import read_input


def _digits_or_null(field: Column) -> Column:
    return when(trim(field).rlike(r"\A\d+\z"), trim(field))


_COLUMNS = {
    "vehicle_id": CsvColumn("vehicle_id", _digits_or_null),
    "class_label": CsvColumn("class_label"),
}


def count_readout_labels(lines: DataFrame) -> DataFrame:
    """Return each readout file's label file and the failed, healthy and unknown row counts of their left join.

    A file with no usable label file is marked ``defaulted`` and all its readouts count as healthy. Both sides
    are pre-aggregated per truck and the counts multiplied, which avoids a row-level join.
    """
    is_readout_file = col("file_name").endswith(READOUT_FILE_SUFFIX)
    line_counts = materialize(
        _count_lines_per_vehicle(lines.where(is_readout_file | is_label_file())),
        "label-tallies",
    )
    labels = line_counts.where(is_label_file()).withColumnRenamed(
        "file_name", "label_file"
    )
    readouts = line_counts.where(is_readout_file).select(
        *FILE_KEY,
        "vehicle_id",
        split_of_readout_file().alias("data_split"),
        col("lines").alias("readouts")
    )
    joined = (
        join_lookup(
            readouts, _select_label_file_per_split(labels), ["folder", "data_split"]
        )
        .withColumn("defaulted", ~is_true(col("is_usable")))
        .join(
            labels.where(col("lines") > 0),
            ["folder", "label_file", "vehicle_id"],
            "left",
        )
    )

    def count_joined_rows(
        labels_per_readout: Column, if_unmatched: int, if_defaulted: int
    ) -> Column:
        factor = when(col("defaulted"), if_defaulted).otherwise(
            coalesce(labels_per_readout, lit(if_unmatched))
        )
        return F.sum(col("readouts") * factor)

    failed = col("failed")
    healthy = col("healthy")
    return joined.groupBy(*FILE_KEY, "label_file", "defaulted").agg(
        count_joined_rows(failed, if_unmatched=0, if_defaulted=0).alias("failed_rows"),
        count_joined_rows(healthy, if_unmatched=0, if_defaulted=1).alias(
            "healthy_rows"
        ),
        count_joined_rows(
            col("lines") - failed - healthy, if_unmatched=1, if_defaulted=0
        ).alias("unknown_rows"),
    )


def _count_lines_per_vehicle(lines: DataFrame) -> DataFrame:
    """Count data lines per file and truck. Header lines are grouped but not counted, so every file appears."""
    is_data = col("problem").isNull()
    label = col("class_label")
    return (
        read_records(lines, _COLUMNS)
        .groupBy(*FILE_KEY, "has_all_columns", "vehicle_id")
        .agg(
            count_if(is_data).alias("lines"),
            count_if(is_data & (label != 0)).alias("failed"),
            count_if(is_data & (label == 0)).alias("healthy"),
        )
    )


def first_label_files(
    label_files: DataFrame, name_column: str = "file_name"
) -> DataFrame:
    """Select the first label file per folder and ``data_split``, matching on the lowercased name's prefix.

    Each name is exploded into all of its prefixes, which turns the prefix match into an equi-join.
    """
    name = lower(name_column)
    prefixes = transform(
        sequence(lit(0), F.length(name)), lambda length: left(name, length)
    )
    candidates = label_files.withColumn("data_split", explode(prefixes))
    return get_first_per_key(candidates, ["folder", "data_split"], [name_column])


def _select_label_file_per_split(labels: DataFrame) -> DataFrame:
    is_usable = bool_or(col("has_all_columns") & (col("lines") > 0)).alias("is_usable")
    return first_label_files(
        labels.groupBy("folder", "label_file").agg(is_usable), "label_file"
    )


def label_landing_readouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the matching label file to each truck readout file and count the rows per outcome."""
    return count_readout_labels(read_input(spark, data_dir, "landing_lines"))
