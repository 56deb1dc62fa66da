"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Results are written as Parquet instead of being cached. This avoids recomputation after executor
loss, allows column pruning in later scans, and gives Spark accurate sizes for join planning.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from courselake.sources.files import TemporaryFolder

_scoped_scratch_folder = ContextVar("short_lived_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _get_application_folder(parent: str) -> str:
    folder = TemporaryFolder(SparkSession.active(), parent)
    folder.remove_at_exit()
    return folder.path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted on application exit at the latest."""
    folder = _scoped_scratch_folder.get() or _get_application_folder(
        get_checkpoint_folder(spark)
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths allocated in a ``with`` block on exit, as streaming jobs require."""
    folder = TemporaryFolder(
        spark, _get_application_folder(get_checkpoint_folder(spark))
    )
    token = _scoped_scratch_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage."""
    path = scratch_path(df.sparkSession, "rows")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch files."""
    path = scratch_path(spark, "rows")
    with short_lived_scratch(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
