"""Profile landing CSV files before they are loaded.

The functions take a DataFrame of lines, either the ``landing_lines`` table or files read with ``read_lines``.
"""

import posixpath
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from millwright.functions.numbers import is_decimal
from millwright.functions.text import fill_unnamed_headers, split_fields
from millwright.operators.keyed import get_first_per_key, join_lookup
from millwright.scratch import materialize
from millwright.sources.csv_records import extract_headers, drop_empty_lines
from millwright.sources.files import FILE_KEY, Files, list_files
from millwright.sources.inputs import read_input, create_local_dataframe

# Field values that are treated as missing.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

_INTEGER = r"\A[+-]?\d{1,18}\z"
_BYTES_PER_MB = 1024 * 1024
_BYTE_ORDER_MARK_BYTES = 3


def is_csv() -> Column:
    """Check whether the file name ends in '.csv' (case-sensitive)."""
    return col("file_name").endswith(".csv")


def is_label_file() -> Column:
    """Check whether the file name contains 'label' (case-insensitive)."""
    return lower("file_name").contains("label")


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """List the size and type of every file under a folder without reading file contents."""
    return _select_file_metadata(list_files(spark, root))


def _select_file_metadata(listing: DataFrame) -> DataFrame:
    return listing.select(
        *FILE_KEY,
        "size_bytes",
        bround(col("size_bytes") / _BYTES_PER_MB, 2).alias("size_mb"),
        is_csv().alias("is_csv"),
        is_label_file().alias("is_label_file"),
    )


def _filter_csv_lines(lines: DataFrame) -> DataFrame:
    return drop_empty_lines(lines).where(is_csv())


def _take_first_lines_per_batch(lines: DataFrame, record_count: int) -> DataFrame:
    """Keep the first lines of every CSV file within each batch, so only those are sorted and shuffled."""

    def take_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.sort_indices(batch, [("line_no", "ascending")])
            file_keys = (
                batch.select(["folder", "file_name"])
                .take(order)
                .to_pandas(strings_to_categorical=True)
            )
            ranks = (
                file_keys.groupby(list(file_keys), observed=True).cumcount().to_numpy()
            )
            yield batch.take(order.filter(ranks <= record_count))

    csv_lines = _filter_csv_lines(lines)
    return csv_lines.mapInArrow(take_first_lines, csv_lines.schema)


def _get_file_heads(lines: DataFrame, record_count: int) -> DataFrame:
    """Return each CSV file's column ``names`` and the fields of its first ``records``.

    Spark applies the rank limit in every task before the shuffle, so no whole file is shuffled to one partition.
    """
    rank = row_number().over(Window.partitionBy(*FILE_KEY).orderBy("line_no"))
    first_lines = (
        _filter_csv_lines(lines)
        .withColumn("rank", rank)
        .where(col("rank") <= record_count + 1)
    )
    sorted_lines = sort_array(
        collect_list(struct("rank", split_fields("line_text").alias("fields")))
    )["fields"]
    names = fill_unnamed_headers(col("lines")[0])
    records = F.slice("lines", 2, record_count)
    heads = first_lines.groupBy(*FILE_KEY).agg(sorted_lines.alias("lines"))
    return heads.select(*FILE_KEY, names.alias("names"), records.alias("records"))


def compute_file_profiles(lines: DataFrame, max_columns: int = 5) -> DataFrame:
    """Compute each CSV file's exact shape, ragged row count, first column names and first record."""
    return _build_profiles(
        _filter_csv_lines(lines).groupBy(*FILE_KEY, _field_count()).count(),
        lines,
        max_columns,
    )


def _field_count() -> Column:
    return when(col("line_text") != "", size(split_fields("line_text"))).alias("width")


def _build_profiles(
    widths: DataFrame, first_lines: DataFrame, max_columns: int
) -> DataFrame:
    heads = _get_file_heads(first_lines, 1).select(
        *FILE_KEY,
        size("names").alias("column_count"),
        F.slice("names", 1, max_columns).alias("first_columns"),
        flatten("records").alias("sample_values"),
    )
    ragged_count = when(col("width") != col("column_count"), col("count")).otherwise(0)
    return (
        heads.join(widths, list(FILE_KEY))
        .groupBy(*heads.columns)
        .agg(
            (F.sum("count") - 1).alias("row_count"),
            F.sum(ragged_count).alias("ragged_rows"),
        )
        .select(
            *FILE_KEY,
            "row_count",
            "column_count",
            "ragged_rows",
            "first_columns",
            "sample_values",
        )
    )


def profile_folder(
    spark: SparkSession, root: str, expected: Sequence[str] = (), max_columns: int = 5
) -> DataFrame:
    """Profile the CSV files under a folder, including each file's size and ``status``.

    Files that cannot be fully read are marked 'unreadable', and ``expected`` relative paths that do not exist
    are marked 'missing'. Neither prevents the other files from being profiled.
    """
    files = Files.under(spark, root, "*.csv")
    file_sizes = _select_file_metadata(files.listing).select(
        *FILE_KEY, "size_bytes", "size_mb"
    )
    by_width = files.lines(skip_unreadable=True).groupBy(*FILE_KEY, _field_count())
    widths = materialize(
        by_width.agg(count("*").alias("count"), F.sum("line_bytes").alias("bytes")),
        "widths",
    )
    profiles = _build_profiles(
        widths.dropna(subset="width"), files.heads(2, skip_unreadable=True), max_columns
    )
    expected_files = create_local_dataframe(
        spark,
        [posixpath.split(path) for path in set(expected)],
        "folder string, file_name string",
    )
    bytes_read = widths.groupBy(*FILE_KEY).agg(
        F.sum(col("bytes") + col("count")).alias("bytes_read")
    )
    is_partial_read = coalesce("bytes_read", lit(0)) + _BYTE_ORDER_MARK_BYTES < col(
        "size_bytes"
    )
    status = (
        when(col("size_bytes").isNull(), "missing")
        .when(is_partial_read, "unreadable")
        .when(col("column_count").isNull(), "no_header")
        .otherwise("ok")
    )
    return (
        file_sizes.join(expected_files, list(FILE_KEY), "full")
        .join(bytes_read, list(FILE_KEY), "left")
        .join(profiles, list(FILE_KEY), "left")
        .withColumn("status", status)
        .drop("bytes_read")
    )


def build_file_previews(lines: DataFrame, record_count: int = 3) -> DataFrame:
    """Return the first records of every CSV file, one row per field. Short lines are padded with nulls."""
    return (
        _get_file_heads(_take_first_lines_per_batch(lines, record_count), record_count)
        .select(
            *FILE_KEY, "names", posexplode("records").alias("record_index", "fields")
        )
        .select("*", posexplode("names").alias("column_position", "column_name"))
        .select(
            *FILE_KEY,
            (col("record_index") + 1).alias("record_no"),
            "column_position",
            "column_name",
            get("fields", col("column_position")).alias("field_text"),
        )
    )


def _infer_field_type(field: Column) -> Column:
    text = trim(field)
    return (
        when(text.isin(*MISSING_MARKERS), "missing")
        .when(text.rlike(_INTEGER), "integer")
        .when(is_decimal(text), "decimal")
        .otherwise("text")
    )


def column_types(lines: DataFrame) -> DataFrame:
    """Infer the type of every CSV column from all lines whose field count matches the header.

    Field types are counted per line width, including the header line. The counts are then joined to the header
    and its contribution is subtracted, which avoids joining the raw lines.
    """
    field_types = ("missing", "integer", "text")
    fields = _filter_csv_lines(lines).select(
        *FILE_KEY, split_fields("line_text").alias("fields")
    )
    # With an inner explode or a nullable join key, the optimizer infers filters that split every line again.
    exploded_fields = posexplode_outer("fields").alias("column_position", "field")
    type_counts = (
        fields.select(
            *FILE_KEY, coalesce(size("fields"), lit(0)).alias("width"), exploded_fields
        )
        .withColumn("kind", _infer_field_type(col("field")))
        .groupBy(*FILE_KEY, "width", "column_position")
        .agg(
            count("*").alias("lines"),
            *[count_if(col("kind") == kind).alias(kind) for kind in field_types],
        )
    )
    headers = extract_headers(_filter_csv_lines(lines)).select(
        *FILE_KEY, "header", size("header").alias("width")
    )
    position = col("column_position")
    header_type = _infer_field_type(get("header", position))
    missing_count, int_count, text_count = (
        col(kind) - (header_type == kind).cast("int") for kind in field_types
    )
    row_count = col("lines") - 1
    dtype = (
        when((text_count > 0) | (row_count == 0), "str")
        .when(int_count == row_count, "int64")
        .otherwise("float64")
    )
    return type_counts.join(
        headers.withColumn("names", fill_unnamed_headers("header")),
        [*FILE_KEY, "width"],
    ).select(
        *FILE_KEY,
        position,
        get("names", position).alias("column_name"),
        dtype.alias("dtype"),
        missing_count.alias("missing_count"),
        text_count.alias("text_count"),
    )


def header_changes(lines: DataFrame) -> DataFrame:
    """Compare each CSV file's header with the most common one among files of the same name (case-insensitive)."""
    headers = materialize(
        extract_headers(_filter_csv_lines(lines)), "headers"
    ).withColumn("name", lower("file_name"))
    variants = headers.groupBy("name", col("header").alias("usual")).agg(
        (-count("*")).alias("rarity"), F.min("line_no").alias("first_seen")
    )
    baseline_headers = get_first_per_key(
        variants, ["name"], ["rarity", "first_seen"]
    ).select("name", "usual")
    missing = array_except("usual", "header")
    extra = array_except("header", "usual")
    drift_status = (
        when(col("header") == col("usual"), "same")
        .when(size(missing) + size(extra) > 0, "changed")
        .otherwise("reordered")
    )
    return join_lookup(headers, baseline_headers, ["name"]).select(
        *FILE_KEY,
        drift_status.alias("verdict"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
    )


def profile_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, first column names and a sample record of every landing CSV file."""
    return compute_file_profiles(read_input(spark, data_dir, "landing_lines"))


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first three records of every landing CSV file, one row per field."""
    return build_file_previews(read_input(spark, data_dir, "landing_lines"))


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing column's inferred type and how many columns in its file share that type."""
    same_type_count = (
        count("*").over(Window.partitionBy(*FILE_KEY, "dtype")).cast("int")
    )
    return column_types(read_input(spark, data_dir, "landing_lines")).withColumn(
        "columns_of_type", same_type_count
    )


def profile_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the columns of each type in every landing file."""
    sorted_columns = sort_array(collect_list(struct("column_position", "column_name")))
    by_type = column_types(read_input(spark, data_dir, "landing_lines")).groupBy(
        *FILE_KEY, "dtype"
    )
    return by_type.agg(
        count("*").alias("column_count"),
        sorted_columns["column_name"].alias("column_names"),
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in landing files: reordered, added or missing columns."""
    return header_changes(read_input(spark, data_dir, "landing_lines"))
