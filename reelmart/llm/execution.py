"""Execution helpers for shipping this package to workers, size-limited broadcast joins and shuffle file cleanup."""

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.joins import skew_join
from reelmart.storage import files
from reelmart.storage.scratch import application_folder

# Maximum size of a table that is broadcast to avoid shuffling the corpus.
BROADCAST_BYTES = 64 * 2**20
# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_app_ids: set[str] = set()


def _iter_module_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package_to_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application, so they do not need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_files(resources.files("reelmart"), "reelmart"):
            archive.writestr(name, source)
    path = f"{application_folder(spark)}/{files.unique_name('library')}.zip"
    files.create_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def join_to_corpus(
    corpus: DataFrame,
    lookup_df: DataFrame,
    on,
    how: str,
    row_count: int,
    row_bytes: int,
) -> DataFrame:
    """Join a narrow lookup table of known size to the corpus, broadcasting it if small enough to avoid a shuffle.

    Larger tables use a shuffle join that allows skewed keys to be split. Both strategies return the same rows.
    """
    if row_count * (row_bytes + _ROW_OVERHEAD_BYTES) <= BROADCAST_BYTES:
        return corpus.join(F.broadcast(lookup_df), on, how)
    return skew_join(corpus, lookup_df, on, how)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
