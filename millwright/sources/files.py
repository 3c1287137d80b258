"""Read landed files as DataFrames with one row per file or per line, including files Spark treats as hidden."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    decode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substr,
    substring_index,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)

from millwright.operators.unions import union_by_name
from millwright.scratch import materialize
from millwright.sources import direct
from millwright.sources.folders import Folder, literal_path
from millwright.sources.inputs import create_local_dataframe

FILE_KEY = ("folder", "file_name")
LISTING_SCHEMA = "folder string, file_name string, path string, size_bytes bigint, modified_ms bigint"
UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Matches the hidden paths that Spark's readers skip.
_HIDDEN_PATH = r"(\A|/)(\.|_[^=/]*(/|\z))|\._COPYING_(/|\z)"


@dataclass(frozen=True)
class Files:
    """A set of files under ``root``. ``listing`` follows ``LISTING_SCHEMA``, with folders relative to ``root``."""

    root: str
    listing: DataFrame

    @classmethod
    def under(cls, spark: SparkSession, root: str, pattern: str = "*") -> "Files":
        """Snapshot the listing of files under ``root`` whose names match the glob pattern."""
        return cls(root, materialize(list_files(spark, root, pattern), "listing"))

    def where(self, condition: Column) -> "Files":
        """Filter the files by a condition on the listing columns."""
        return replace(self, listing=self.listing.where(condition))

    def lines(self, encoding: str = UTF_8, skip_unreadable: bool = False) -> DataFrame:
        """Read all lines in the layout of the ``landing_lines`` table. Large files are read in parallel.

        ``line_bytes`` is the line's length in bytes in the source file, excluding the line feed.
        """
        return with_line_order(
            _decode_lines(self._raw_lines(skip_unreadable), encoding)
        )

    def heads(
        self, count: int, encoding: str = UTF_8, skip_unreadable: bool = False
    ) -> DataFrame:
        """Like ``lines``, but read only the first ``count`` non-empty lines of each file."""
        raw_df = direct.read_first_lines(self.listing, count, skip_unreadable)
        return with_line_order(
            _decode_lines(
                _with_folder_and_file_name(raw_df, self.root).drop("path"), encoding
            )
        )

    def digests(self) -> DataFrame:
        """Compute a content ``digest`` for each file, regardless of format. Empty files produce no row.

        The digest is a sum of per-line hashes, so a single file can be split across tasks.
        """
        hash_sum = F.sum(xxhash64("value").cast("decimal(20,0)")).cast("string")
        return self._raw_lines().groupBy(*FILE_KEY).agg(hash_sum.alias("digest"))

    def _raw_lines(self, skip_unreadable: bool = False) -> DataFrame:
        spark = self.listing.sparkSession
        # Spark's readers keep all paths on the driver anyway. An explicit path is hidden only if its file name is.
        paths = self.listing.select(
            "path", col("file_name").rlike(_HIDDEN_PATH).alias("hidden")
        ).toArrow()
        visible_paths = [
            path
            for path, is_hidden in zip(*paths.to_pydict().values(), strict=True)
            if not is_hidden
        ]
        reader = spark.read.options(
            ignoreCorruptFiles=skip_unreadable, ignoreMissingFiles=skip_unreadable
        )
        line_dfs = []
        if visible_paths:
            raw_df = reader.text(
                list(map(literal_path, visible_paths)),
                lineSep="\n",
                recursiveFileLookup=True,
            )
            line_dfs.append(_with_source_file(raw_df, self.root))
        if len(visible_paths) < len(paths) or not line_dfs:
            hidden_df = direct.read_all_lines(
                self.listing.where(col("file_name").rlike(_HIDDEN_PATH)),
                skip_unreadable,
            )
            line_dfs.append(
                _with_folder_and_file_name(hidden_df, self.root).drop("path")
            )
        return union_by_name(line_dfs)


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """List matching files at or below ``root`` as ``LISTING_SCHEMA`` rows, without opening them.

    ``pattern`` is a file name glob: ``*`` matches any text, ``?`` one character and ``[...]`` a character class.
    """
    folder = Folder(spark, root)
    if not folder.contains("."):
        raise FileNotFoundError(folder.path)
    parent, _, name = folder.path.rpartition("/")
    files_df = (
        direct.walk_files(spark, parent, [name])
        if folder.is_file()
        else direct.walk_files(spark, folder.path, folder.names())
    )
    return _with_folder_and_file_name(files_df, root).where(name_matches(pattern))


def list_table_files(spark: SparkSession, root: str) -> Files:
    """List a Parquet table's data files, which by convention exclude empty files and names starting with . or _."""
    listing_df = spark.read.load(
        literal_path(root), "binaryFile", recursiveFileLookup=True
    ).select(
        "path",
        col("length").alias("size_bytes"),
        unix_millis("modificationTime").alias("modified_ms"),
    )
    return Files(root, _with_folder_and_file_name(listing_df, root))


def listed_files(spark: SparkSession, root: str, rows: Sequence[Sequence]) -> Files:
    """Build a ``Files`` instance from local listing rows."""
    return Files(root, create_local_dataframe(spark, rows, LISTING_SCHEMA))


def name_matches(pattern: str) -> Column:
    """Return a predicate matching ``file_name`` against a glob pattern. See ``list_files`` for the syntax."""
    wildcards = {"*": ".*", "?": "."}
    tokens = re.findall(r"\[[^\]\[]+\]|.", pattern, re.DOTALL)
    regex_parts = (
        wildcards.get(token) or (token if len(token) > 1 else re.escape(token))
        for token in tokens
    )
    return col("file_name").rlike(rf"(?s)\A{''.join(regex_parts)}\z")


def is_hidden_from_streams() -> Column:
    """Return a predicate for files that Spark's file streams skip because of a hidden file or folder name."""
    return concat_ws("/", *FILE_KEY).rlike(_HIDDEN_PATH)


def read_lines(
    spark: SparkSession, root: str, pattern: str = "*", encoding: str = UTF_8
) -> DataFrame:
    """Read the lines of all matching files at or below ``root``."""
    return Files.under(spark, root, pattern).lines(encoding)


def watch_lines(
    spark: SparkSession, root: str, pattern: str, max_bytes_per_batch: int
) -> DataFrame:
    """Stream lines from UTF-8 files as they arrive, excluding files that match ``is_hidden_from_streams``.

    A file never spans micro-batches. Apply ``with_line_order`` to each micro-batch.
    """
    reader = spark.readStream.options(
        lineSep="\n", **stream_options(max_bytes_per_batch)
    )
    raw_df = reader.text(
        literal_path(root), pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return _decode_lines(_with_source_file(raw_df, root), UTF_8)


def stream_options(max_bytes_per_batch: int) -> dict[str, str]:
    """Return file stream options that cap batch size and lift the default age limit (a week behind the newest file)."""
    return {"maxBytesPerTrigger": str(max_bytes_per_batch), "maxFileAge": "36500d"}


def with_line_order(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no``, a sort key that orders lines by file and position. Apply directly after the scan.

    Text files have no row index, so the key is a struct rather than a sequential number. Values are comparable
    only within a single read of the files.
    """
    sort_key = struct(
        *FILE_KEY, "split_start", monotonically_increasing_id().alias("row_id")
    )
    return lines_df.withColumn("line_no", sort_key).drop("split_start")


def _with_source_file(raw_df: DataFrame, root: str) -> DataFrame:
    """Add source file columns from the text reader's metadata, which gives the path as a percent-encoded URI."""
    encoded_path = substr(
        "_metadata.file_path",
        lit(len(Folder(raw_df.sparkSession, root).uri_prefix()) + 1),
    )
    folder, name = map(_unescape, _split_path(encoded_path))
    split_start = col("_metadata.file_block_start").alias("split_start")
    return raw_df.select(
        folder.alias("folder"),
        name.alias("file_name"),
        split_start,
        col("value").cast("binary"),
    )


def _with_folder_and_file_name(df: DataFrame, root: str) -> DataFrame:
    folder, name = _split_path(
        substr("path", lit(len(Folder(df.sparkSession, root).base_path()) + 2))
    )
    return df.select(folder.alias("folder"), name.alias("file_name"), "*")


def _split_path(relative_path: Column) -> tuple[Column, Column]:
    name = substring_index(relative_path, "/", -1)
    return left(relative_path, length(relative_path) - length(name) - 1), name


def _decode_lines(raw_df: DataFrame, encoding: str) -> DataFrame:
    value = col("value")
    text = value.cast("string") if encoding == UTF_8 else decode(value, encoding)
    line = when(
        value.cast("string").endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    return raw_df.select(
        *FILE_KEY,
        "split_start",
        line.alias("line_text"),
        octet_length(value).alias("line_bytes"),
    )


def _unescape(part: Column) -> Column:
    # In a path, unlike in a query string, a plus sign is not a space.
    decoded = url_decode(F.replace(part, lit("+"), lit("%2B")))
    # Make the column non-nullable so joins on it do not decode it again for their null check.
    return coalesce(decoded, lit(""))
