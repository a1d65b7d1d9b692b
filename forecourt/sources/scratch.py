"""Working storage that outlives any executor, in the folder named by ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def scratch_root(spark: SparkSession) -> Folder:
    """Return the shared folder for intermediate results.

    If none is configured, fall back to a temporary folder in local mode only, since executors on
    a cluster could not access it.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="forecourt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return Folder(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    Unlike a checkpoint, the result has actual size statistics for planning broadcast joins.
    """
    spark = rows.sparkSession
    folder = folder or scratch_root(spark).new_subfolder("stage")
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary folder in shared storage and delete it on exit."""
    folder = scratch_root(spark).new_subfolder("stage")
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` in shared storage and delete the files on exit."""
    with scratch_folder(rows.sparkSession) as folder:
        yield stored(rows, folder)


@contextmanager
def stages(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages DataFrames with `stored`. Their files are deleted on exit."""
    with scratch_folder(spark) as folder:
        yield lambda rows: stored(rows, folder.new_subfolder("rows"))
