"""Read input tables and build small DataFrames from literal rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.sources.folders import Folder, literal_path
from millwright.sources.schemas import INPUT_TABLES, input_schema


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which is either a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _read(spark.read, table, [input_path(data_dir, table)])


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_input(spark, data_dir, table) for table in tables]


def read_input_files(
    spark: SparkSession, data_dir: str, table: str, paths: Sequence[str]
) -> DataFrame:
    """Read selected files of an input table, including any partition columns encoded in their paths."""
    return _read(
        spark.read.option(
            "basePath", Folder(spark, input_path(data_dir, table)).base_path()
        ),
        table,
        paths,
    )


def _read(reader: DataFrameReader, table: str, paths: Sequence[str]) -> DataFrame:
    # Restore the declared column order, since Spark moves partition columns to the end.
    return (
        reader.schema(input_schema(table))
        .parquet(*map(literal_path, paths))
        .select(*INPUT_TABLES[table])
    )


def place_in_files() -> Column:
    """Return a row ID that distinguishes duplicate rows of an input table and is stable across reads."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so that the optimizer knows its exact size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
