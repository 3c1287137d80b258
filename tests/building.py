"""Helpers for building small test inputs."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from millwright.sources.schemas import INPUT_TABLES, input_schema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling omitted columns with null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in INPUT_TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), input_schema(table_name)
    )


def write_part_file(folder: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows of an input table to a new Parquet part file in ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table as two part files. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        for part in range(2):
            write_part_file(
                folder / f"{table_name}.parquet",
                table_name,
                tables.get(table_name, [])[part::2],
            )
    return str(folder)


def write_files(
    root: Path,
    files: Mapping[str, Sequence[str]],
    encoding: str = "utf-8",
    line_end: str = "\n",
) -> str:
    """Write text files under ``root`` from a mapping of relative path to lines."""
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            "".join(line + line_end for line in lines).encode(encoding)
        )
    return str(root)
