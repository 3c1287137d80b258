"""Parse CSV files whose header columns vary from file to file.

Spark's CSV reader applies a schema by position and silently pads or truncates ragged lines, so a file with two
columns swapped would load incorrectly without an error. This module parses each line against its own file's header.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    pmod,
    sha1,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from millwright.functions.columns import ColumnOrName
from millwright.functions.numbers import is_decimal_cast_safe, finite, parse_decimal
from millwright.functions.text import split_fields
from millwright.operators.keyed import get_first_per_key, join_lookup
from millwright.scratch import materialize
from millwright.sources.files import FILE_KEY, UTF_8, Files

RAGGED_LINE = "ragged_line"
REPEATED_HEADER = "repeated_header"
REJECTED_LINES_SCHEMA = (
    "folder string, file_name string, reason string, line_text string, copies bigint"
)

_KEYS_PER_HEADER = 256


@dataclass(frozen=True)
class CsvColumn:
    """A CSV column definition: its exact header name, its parser and a default for files without the column."""

    header: str
    parse: Callable[[Column], Column] = parse_decimal
    if_absent: float | None = None


def text_or_null(field: Column) -> Column:
    """Parse a text field, converting an empty string to null."""
    return nullif(field, lit(""))


def drop_empty_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out null and empty lines."""
    return lines_df.where(col("line_text") != "").select(
        *FILE_KEY, "line_no", "line_text"
    )


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first non-empty line, split into a ``header`` array, with its ``line_no``."""
    first_lines = get_first_per_key(drop_empty_lines(lines_df), FILE_KEY, ["line_no"])
    return first_lines.select(
        *FILE_KEY, "line_no", split_fields("line_text").alias("header")
    )


def read_file_records(
    files: Files,
    columns: Mapping[str, CsvColumn],
    encoding: str = UTF_8,
    per_header: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Parse files with ``read_records``, reading their headers directly to avoid an extra full scan."""
    return read_records(
        files.lines(encoding), columns, per_header, first_lines=files.heads(1, encoding)
    )


def read_records(
    lines_df: DataFrame,
    columns: Mapping[str, CsvColumn],
    per_header: Mapping[str, Column] | None = None,
    first_lines: DataFrame | None = None,
) -> DataFrame:
    """Parse each non-empty line into ``fields``, the requested ``columns`` and a ``problem`` (null for valid lines).

    ``has_all_columns`` indicates whether the file contains every requested column. ``per_header`` defines extra
    columns derived from ``header``, evaluated per header rather than per line. Pass ``first_lines`` to avoid
    scanning all lines for the headers.
    """
    numeric_names = [
        name for name, column in columns.items() if column.parse is parse_decimal
    ]
    ordered_names = [
        *numeric_names,
        *(name for name in columns if name not in numeric_names),
    ]
    header_names = lit([columns[name].header for name in ordered_names])
    positions = transform(
        header_names, lambda name: array_position("header", name).cast("int") - 1
    )
    fields_df = drop_empty_lines(lines_df).withColumn(
        "fields", split_fields("line_text")
    )
    headers_df = (
        first_lines.withColumn("header", split_fields("line_text"))
        if first_lines
        else extract_headers(lines_df)
    )
    # Validate the line once instead of each numeric field, and cast as an array to keep the generated code small.
    raw_values = array(
        *[get("fields", col("places")[index]) for index in range(len(numeric_names))]
    )
    parsed_values = transform(
        F.slice("places", 1, len(numeric_names)),
        lambda pos: parse_decimal(get("fields", pos)),
    )
    numbers = when(
        is_decimal_cast_safe("line_text"), raw_values.try_cast("array<double>")
    ).otherwise(parsed_values)

    def parse_column(name: str, column: CsvColumn) -> Column:
        index = ordered_names.index(name)
        pos = col("places")[index]
        value = (
            finite(col("numbers")[index])
            if name in numeric_names
            else column.parse(get("fields", pos))
        )
        return (
            value
            if column.if_absent is None
            else when(pos < 0, column.if_absent).otherwise(value)
        )

    fields, header = col("fields"), col("header")
    reject_reason = when(size(fields) != size(header), RAGGED_LINE).when(
        fields == header, REPEATED_HEADER
    )
    return (
        _with_headers(
            fields_df, headers_df, {"places": positions, **(per_header or {})}
        )
        .withColumns(
            {
                "numbers": numbers,
                "problem": reject_reason,
                "has_all_columns": array_min("places") >= 0,
            }
        )
        .withColumns(
            {name: parse_column(name, column) for name, column in columns.items()}
        )
    )


def _with_headers(
    lines_df: DataFrame, headers_df: DataFrame, per_header: Mapping[str, Column]
) -> DataFrame:
    """Join each line to its file's header.

    Uses two joins because the per-file headers look small when compressed but are far too large to broadcast.
    Most files share a few distinct headers, so the join key is salted to avoid skew.
    """
    salt = pmod(xxhash64(*FILE_KEY), lit(_KEYS_PER_HEADER))
    salted_key = sha1(to_json(struct("header", salt))).alias("layout")
    headers_df = materialize(
        headers_df.select(*FILE_KEY, "header", salted_key), "headers"
    )
    layouts_df = (
        headers_df.select("layout", "header").distinct().withColumns(dict(per_header))
    )
    return join_lookup(
        join_lookup(lines_df, headers_df.drop("header"), FILE_KEY, "inner"),
        layouts_df,
        ["layout"],
        "inner",
    ).drop("layout")


def materialize_records(records_df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Materialize the selected columns and the raw text of rejected lines to avoid reparsing downstream."""
    text_if_rejected = when(col("problem").isNotNull(), col("line_text")).alias(
        "line_text"
    )
    return materialize(
        records_df.select(*FILE_KEY, "problem", text_if_rejected, *columns), "records"
    )


def reject_unless(records_df: DataFrame, is_valid: Column, reason: str) -> DataFrame:
    """Mark records as rejected where ``is_valid`` is false, preserving any existing rejection reason."""
    return records_df.withColumn(
        "problem", coalesce("problem", when(~is_valid, reason))
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the records that have not been rejected."""
    return records_df.where(col("problem").isNull())


def get_rejected_lines(records_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine with their occurrence counts, excluding each file's first header line."""
    occurrences = count("*") - (col("reason") == REPEATED_HEADER).cast("int")
    # Repeated headers may be quoted differently, so group them by file rather than by line text.
    grouping_text = when(col("problem") != REPEATED_HEADER, col("line_text"))
    return (
        records_df.where(col("problem").isNotNull())
        .select(
            *FILE_KEY,
            col("problem").alias("reason"),
            grouping_text.alias("wording"),
            "line_text"
        )
        .groupBy(*FILE_KEY, "reason", "wording")
        .agg(F.min("line_text").alias("line_text"), occurrences.alias("copies"))
        .where(col("copies") > 0)
        .drop("wording")
    )
