"""Intermediate tables stored in the shared checkpoint directory so they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.storage.files import OwnedFolder
from reelmart.storage.parquet import Snapshot

# Maximum row count for broadcasting a key table. Larger tables use a shuffle join.
BROADCAST_ROWS = 2_000_000

_application_roots: dict[tuple[str, str], str] = {}
_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in spark.checkpoint.dir. Only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="reelmart-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory. It is deleted when the application exits."""
    shared_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_roots:
        root = OwnedFolder(spark, shared_dir, "reelmart")
        root.remove_at_exit()
        _application_roots[cache_key] = root.path
    return _application_roots[cache_key]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new scratch path, deleted when the enclosing `scratch_scope` exits, or otherwise at application exit."""
    folder = OwnedFolder(spark, application_folder(spark), label)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Use for jobs that write their output elsewhere."""
    scoped_folders: list[OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def write_scratch(rows: DataFrame, label: str) -> Snapshot:
    """Write `rows` to a scratch directory, recording the row count during the write."""
    return Snapshot.write(rows, scratch_folder(rows.sparkSession, label))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` and read them back to truncate lineage and give the planner accurate size statistics."""
    return write_scratch(rows, label).read(rows.sparkSession)


def as_lookup_table(spark: SparkSession, keys: Snapshot) -> DataFrame:
    """Read a key table for a join, broadcasting it when small enough so the other side is not shuffled."""
    return (
        F.broadcast(keys.read(spark))
        if keys.row_count <= BROADCAST_ROWS
        else keys.read(spark)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Unlike a table write, it preserves partitioning and row order within partitions."""
    spark = rows.sparkSession
    shared_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()
