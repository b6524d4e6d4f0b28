"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratingscope.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which Spark is also set to checkpoint in.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ratingscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder that is deleted when the application exits."""
    folder = _generate_scratch_path(spark)
    filesystem.make_temporary_folder(spark, folder)
    return folder


def materialize(frame: DataFrame, compressed: bool = True) -> DataFrame:
    """Write `frame` to a scratch Parquet table and read it back.

    Use for large results: readers get column pruning, predicate pushdown and accurate sizes. Spark
    picks broadcast joins by file size, so disable compression for highly compressible join inputs.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark)}/table"
    frame.write.options(**({} if compressed else _UNCOMPRESSED_OPTIONS)).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` as a scratch table that is deleted when the context exits."""
    spark = frame.sparkSession
    folder = _generate_scratch_path(spark)
    created_folders = filesystem.CreatedFolders(spark)
    created_folders.create(folder)
    try:
        frame.write.parquet(f"{folder}/table")
        yield spark.read.schema(frame.schema).parquet(f"{folder}/table")
    finally:
        created_folders.remove_all_but([])


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a reliable checkpoint.

    Use for aggregates and results that are read in full, as it has less overhead than a table.
    """
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def _generate_scratch_path(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/ratingscope-{uuid.uuid4().hex}"
