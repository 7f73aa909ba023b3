"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlink.errors import ConfigurationError
from wardlink.sources import storage

# Codec for long-lived tables and clinical text. Uses somewhat more CPU than Spark's default, but far less disk.
COMPACT_CODEC = "zstd"

_scope: ContextVar[list[storage.TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to the system temp directory in local mode only."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise ConfigurationError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = storage.TemporaryFolder(spark, get_checkpoint_folder(spark))
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories this thread created in the block, limiting disk use in long-running jobs."""
    folders: list[storage.TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Retain scratch directories created in the block until the application exits, ignoring any enclosing scope."""
    token = _scope.set(None)
    try:
        yield
    finally:
        _scope.reset(token)


def materialize(
    df: DataFrame, folder: str | None = None, *, compact: bool = False
) -> DataFrame:
    """Write a DataFrame as Parquet under `folder`, or a new scratch directory, and read it back.

    This enables column pruning and gives Spark accurate size statistics, so it broadcasts the table
    only if it is small enough and otherwise uses a shuffle whose skewed partitions it can split.
    Uses `COMPACT_CODEC` if `compact` is set, and the session's codec otherwise.
    """
    spark = df.sparkSession
    path = storage.join(folder or create_scratch_folder(spark), "rows")
    df.write.parquet(path, compression=COMPACT_CODEC if compact else None)
    return spark.read.schema(df.schema).parquet(storage.literal(path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage between iterations; cheaper than `materialize` for small, narrow state."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            storage.TemporaryFolder(spark, get_checkpoint_folder(spark)).path
        )
    return df.checkpoint()
