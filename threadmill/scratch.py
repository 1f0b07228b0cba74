"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from threadmill.filesystem import TemporaryFolder
from threadmill.session import is_local

# One task reads each row group. Small row groups let the next step read even a single task's output in parallel.
_ROW_GROUP_BYTES = 8 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors. It lasts until the application or enclosing scope ends."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), f"threadmill-{purpose}")
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the block's scratch folders on exit, so they do not accumulate in a long-running application."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.release()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. The result is cheap to rescan and survives executor loss.

    Unlike a cache, the table has a known size and supports column pruning, which helps Spark plan downstream joins.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, "table"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and release the intermediate scratch tables it created."""
    path = create_scratch_folder(spark, "table")
    with scratch_scope():
        return _store(build(), path)


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it finishes, without waiting for garbage collection.

    Use this for a chain of large materialized steps, whose shuffle files would otherwise accumulate on disk.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadmill-"))
    return sc.getCheckpointDir()
