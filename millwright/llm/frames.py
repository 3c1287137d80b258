"""Helpers for reading text from document DataFrames and adding results without column name collisions."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.functions.columns import ColumnOrName, all_of, as_column
from millwright.llm.arrays import text_slices


def text_of(column: ColumnOrName) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def to_document_id(column: ColumnOrName) -> Column:
    """Cast a column to the document ID type, ``long``."""
    return as_column(column).cast("long")


def identity_columns(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the composite key (``id``, ``digest``), which distinguishes documents with null or duplicate IDs."""
    return {"id": to_document_id(id_column), "digest": xxhash64(text_of(text_column))}


def temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it in a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    tmp_col = temp_column_name()
    df = df.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def join_results(
    df: DataFrame,
    keys: Mapping[str, Column],
    results: DataFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results`` on ``keys`` (null-safe) and add the fields of ``build_struct(match)`` as columns.

    ``match`` is the matching row of ``results`` as a struct, or null if there is none.
    """
    tmp_col = temp_column_name()
    join_condition = all_of(
        key.eqNullSafe(col(tmp_col)[field]) for field, key in keys.items()
    )
    joined = df.join(results.select(struct("*").alias(tmp_col)), join_condition, "left")
    return with_struct_fields(joined, build_struct(col(tmp_col))).drop(tmp_col)


def make_batch_udf(
    batch_fn: Callable[..., Mapping | Sequence[tuple]], schema: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF that returns a struct with the given schema.

    ``batch_fn`` receives batch slices bounded by the byte size of its first argument, which must not contain nulls.
    It must return one result per row, either as a mapping of column names to arrays or as a list of row tuples.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_type)

    # Spark infers the UDF evaluation type from these type hints.
    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(arrays[0]):
                result = batch_fn(*(array[row_slice] for array in arrays))
                if isinstance(result, Mapping):
                    yield pa.record_batch(dict(result), arrow_schema).to_struct_array()
                else:
                    yield pa.array(result, pa.struct(arrow_schema))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()
