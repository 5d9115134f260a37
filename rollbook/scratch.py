"""Working space in the shared folder named by `spark.checkpoint.dir`, where it outlives any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rollbook.filesystem import NewFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[NewFolder] | None] = ContextVar("scratch_scope", default=None)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory shared by all executors, deleted when its `scratch_scope` or the application exits."""
    folder = NewFolder(
        spark, f"{_get_scratch_root(spark)}/rollbook-{purpose}-{uuid.uuid4().hex}"
    )
    if (scope := _scope.get()) is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


def create_job_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Create a job's output directory: `out_dir`, which must be new and is retained, or else a scratch directory."""
    return (
        NewFolder(spark, out_dir).path if out_dir else create_scratch_dir(spark, "job")
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. DataFrames that read them must not outlive it.

    Can also be used as a decorator on a job that returns only data from its persisted outputs.
    """
    scratch_dirs: list[NewFolder] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_dirs:
            folder.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating lineage so all readers see the same rows."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'pinned')}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"
