"""Queries that return integrity constraint violations, since Parquet tables do not enforce constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from millwright.functions.columns import any_of
from millwright.functions.numbers import finite
from millwright.functions.text import stored_width
from millwright.operators.keyed import join_lookup
from millwright.scratch import materialize


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys, labelled 'replay' if all their rows are identical and 'clash' otherwise.

    Keys are counted first so that full rows are compared only for duplicate keys.
    """
    key_counts_df = df.groupBy(struct(key).alias("_key")).count()
    duplicate_keys_df = materialize(
        key_counts_df.where(col("count") > 1).select("_key"), "repeated-keys"
    )
    duplicates_df = join_lookup(
        df.withColumn("_key", struct(key)), duplicate_keys_df, ["_key"], "left_semi"
    )
    versions_df = duplicates_df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return (
        versions_df.groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("version_count"))
        .where(col("row_count") > 1)
        .withColumn(
            "kind", when(col("version_count") == 1, "replay").otherwise("clash")
        )
    )


def find_missing_values(
    df: DataFrame, row_id: str, required_cols: Sequence[str]
) -> DataFrame:
    """Count null, NaN and infinite values per required column and row id."""
    dtypes = dict(df.dtypes)
    is_missing = {
        name: (finite(name) if dtypes[name] == "double" else col(name)).isNull()
        for name in required_cols
    }
    missing_names = array_compact(
        array(*[when(condition, name) for name, condition in is_missing.items()])
    )
    return (
        df.where(any_of(is_missing.values()))
        .select(
            explode(missing_names).alias("column_name"), col(row_id).alias("row_id")
        )
        .groupBy("column_name", "row_id")
        .agg(count("*").alias("violations"))
    )


def find_orphan_keys(
    df: DataFrame, row_id: str, key: str, parent_df: DataFrame
) -> DataFrame:
    """Return non-null foreign keys missing from the parent table, with their row count and minimum row id.

    Rows are aggregated by key first, so the anti join processes each key once.
    """
    return (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("row_count"), F.min(row_id).alias("first_row_id"))
        .join(parent_df.select(key), key, "left_anti")
        .select(
            lit(key).alias("column_name"),
            col(key).alias("missing_key"),
            "row_count",
            "first_row_id",
        )
    )


def find_invalid_strings(
    df: DataFrame,
    row_id: str,
    max_widths: Mapping[str, int],
    allowed_values: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return one row per violation of a string column's maximum width ('length') or allowed values ('domain')."""
    rules = [
        (name, "length", stored_width(name) > width)
        for name, width in max_widths.items()
    ]
    rules += [
        (name, "domain", ~col(name).isin(*values))
        for name, values in allowed_values.items()
    ]

    def build_violation(name: str, rule: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(rule).alias("rule"),
            col(row_id).alias("row_id"),
            col(name).alias("bad_value"),
        )

    violations = array_compact(
        array(
            *[
                when(is_invalid, build_violation(name, rule))
                for name, rule, is_invalid in rules
            ]
        )
    )
    return (
        df.where(any_of(is_invalid for _, _, is_invalid in rules))
        .select(inline(violations))
        .withColumn("text_length", stored_width("bad_value"))
    )
