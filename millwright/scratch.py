"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from millwright.session import is_local
from millwright.sources.folders import Folder, literal_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The application's checkpoint folder, which lies in the one named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            f"{Folder(spark, configured_dir).path}/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="millwright-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, prefix: str, row_group_rows: int | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory and read it back, so it is computed only once.

    Unlike a checkpoint, the table has size statistics and supports column pruning, so Spark can choose a
    join strategy before any shuffle. Spark reads row groups in batches of thousands of rows, so use a small
    ``row_group_rows`` when individual rows are large.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    options = (
        {"parquet.block.row.count.limit": row_group_rows} if row_group_rows else {}
    )
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
