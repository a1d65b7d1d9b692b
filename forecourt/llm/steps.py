"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from forecourt.session import settings
from forecourt.sources.folders import Folder
from forecourt.sources.scratch import scratch_root, stored

Store = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # A step's shuffle files are unused once its result is stored, so free the disk space eagerly.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Larger Arrow batches only increase memory use in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Compute ``rows`` now, as a table below ``spark.checkpoint.dir`` or in ``folder``."""
    with settings(df.sparkSession, _STEP_SETTINGS):
        return stored(df, folder)


@contextmanager
def temporary_steps() -> Iterator[Store]:
    """Yield a variant of `materialize` whose tables are deleted when the block exits."""
    with ExitStack() as cleanup:

        def store(df: DataFrame) -> DataFrame:
            folder = scratch_root(df.sparkSession).new_subfolder("step")
            cleanup.callback(folder.remove)
            return materialize(df, folder)

        yield store
