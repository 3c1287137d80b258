"""List and read files directly on executors, for cases that Spark's built-in readers do not support.

Spark skips empty files and everything under a name starting with '.' or '_', and it cannot read only the start
of a file. These functions access the same file systems through PyArrow without those limitations.
"""

import io
import posixpath
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.session import get_shuffle_partitions
from millwright.sources.inputs import create_local_dataframe

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 128 << 20

_ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes bigint, modified_ms bigint"
_LINE_SCHEMA = "path string, split_start bigint, value binary"
_ROWS_PER_BATCH = 10_000
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def walk_files(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """List the ``path``, ``size_bytes`` and ``modified_ms`` of all files at or under ``names`` in ``root``.

    The top-level names are listed in parallel, then their children are repartitioned and listed recursively.
    """
    root_entries = [(f"{root}/{name}", True, 0, 0) for name in names]
    children_df = _flat_map_rows(
        create_local_dataframe(spark, root_entries, _ENTRY_SCHEMA),
        partial(_expand_entry, recursive=False),
        _ENTRY_SCHEMA,
    )
    repartitioned_df = children_df.repartition(get_shuffle_partitions(spark), "path")
    return (
        _flat_map_rows(
            repartitioned_df, partial(_expand_entry, recursive=True), _ENTRY_SCHEMA
        )
        .where(~col("is_folder"))
        .drop("is_folder")
    )


def read_all_lines(
    files_df: DataFrame, skip_unreadable: bool = False, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the files' lines as ``path``, ``split_start`` and ``value``. Large files are split and read in parallel."""
    offsets = explode(sequence(lit(0), "size_bytes", lit(split_bytes))).alias("start")
    splits_df = files_df.select("path", offsets).repartition(
        get_shuffle_partitions(files_df.sparkSession), "path", "start"
    )
    return _flat_map_rows(
        splits_df,
        partial(_read_split, length=split_bytes, skip_unreadable=skip_unreadable),
        _LINE_SCHEMA,
    )


def read_first_lines(
    files_df: DataFrame, num_lines: int, skip_unreadable: bool = False
) -> DataFrame:
    """Read only the first ``num_lines`` non-empty lines of each file, with the same schema as ``read_all_lines``."""

    def read_head(path: str) -> Iterator[tuple]:
        lines = _read_split(path, 0, sys.maxsize, skip_unreadable)
        return islice(
            (line for line in lines if line[-1] not in (b"", b"\r")), num_lines
        )

    return _flat_map_rows(files_df.select("path"), read_head, _LINE_SCHEMA)


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema_ddl)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(*row.values())
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(map_batches, schema_ddl)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop path to a PyArrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{base_path.rstrip('/')}/{relative_path}"


def _expand_entry(
    path: str, is_folder: bool, size_bytes: int, modified_ms: int, recursive: bool
) -> Iterator[tuple]:
    if not is_folder:
        yield path, False, size_bytes, modified_ms
        return
    filesystem, fs_path = _resolve_filesystem(path)
    file_info = filesystem.get_file_info(fs_path)
    entries = (
        [file_info]
        if file_info.is_file
        else filesystem.get_file_info(fs.FileSelector(fs_path, recursive=recursive))
    )
    # Skip Hadoop checksum files, which are file system metadata rather than input data.
    checksum_paths = {
        posixpath.join(posixpath.dirname(entry.path), f".{entry.base_name}.crc")
        for entry in entries
    }
    for entry in entries:
        if entry.path not in checksum_paths:
            is_subfolder = entry.type == fs.FileType.Directory
            yield path + entry.path[len(fs_path) :], is_subfolder, entry.size or 0, (
                entry.mtime_ns or 0
            ) // 10**6


def _read_split(
    path: str, start: int, length: int, skip_unreadable: bool
) -> Iterator[tuple]:
    """Yield the lines of one file split.

    Every split except the first skips the line it starts in, and every split reads its last line to the end,
    so each line belongs to exactly one split.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    try:
        with filesystem.open_input_file(fs_path) as file:
            file.seek(start)
            reader = io.BufferedReader(file, 1 << 16)
            offset = start + len(reader.readline()) if start else 0
            while offset <= start + length and (line := reader.readline()):
                yield path, start, (
                    line if offset else line.removeprefix(_BYTE_ORDER_MARK)
                ).removesuffix(b"\n")
                offset += len(line)
    except OSError:
        if not skip_unreadable:
            raise
