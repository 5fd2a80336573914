"""Aggregation over high-cardinality keys, where nearly every row has a unique key.

Spark partially aggregates each input split before the shuffle. With such keys this does not reduce the data, and each
task holds its whole split in a hash table. Only hot keys benefit, so they are detected first and handled separately.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import skew_join
from reelmart.session import LEAST_ROWS_PER_TASK, bounded_task_count
from reelmart.storage.scratch import BROADCAST_ROWS, as_lookup_table, write_scratch

# Average bucket size as a fraction of the hot key threshold.
_BUCKET_LOAD = 0.25


def frequent_keys(
    df: DataFrame, keys: Sequence[str], most: int, row_count: int | None = None
) -> DataFrame | None:
    """Return the `_hash` and row count (`_rows`) of each key with more than `most` rows, or None if there are none.

    Rows are first counted per hash bucket, which shuffles very little data. A hot key pushes its bucket over the
    threshold, so only keys in those buckets are counted individually. Keys whose hashes collide count as one.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    if row_count <= most:
        return None
    bucket = F.pmod("_hash", F.lit(math.ceil(row_count / most / _BUCKET_LOAD)))
    candidates = df.select(F.xxhash64(*keys).alias("_hash")).withColumn(
        "_bucket", bucket
    )
    for group_col in ("_bucket", "_hash"):
        counts = candidates.groupBy(group_col).agg(F.count("*").alias("_rows"))
        over_threshold = write_scratch(
            counts.filter(F.col("_rows") > most), "frequent_keys"
        )
        if not over_threshold.row_count:
            return None
        candidates = skew_join(
            candidates, as_lookup_table(spark, over_threshold), group_col, "left_semi"
        )
    return as_lookup_table(spark, over_threshold)


def join_by_hash(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame, how: str
) -> DataFrame:
    """Join on the hash of `keys` to a table keyed by `_hash`, such as the output of `frequent_keys`."""
    return skew_join(df, hashes, F.xxhash64(*keys) == F.col("_hash"), how).drop("_hash")


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    row_weight: float = 1,
) -> DataFrame:
    """Apply `aggregate`, which must handle each key independently, keeping task size bounded as the table grows.

    The input is read several times, so materialize it first if it is expensive to compute.
    Use a `row_weight` below 1 for narrow rows to allow more rows per task.
    """
    row_count = df.count()
    num_partitions = bounded_task_count(
        df.sparkSession, math.ceil(row_count * row_weight)
    )
    hot_keys = frequent_keys(df, keys, LEAST_ROWS_PER_TASK, row_count)
    if hot_keys is None:
        return aggregate(df.repartition(num_partitions, *keys))
    non_skewed = join_by_hash(df, keys, hot_keys, "left_anti").repartition(
        num_partitions, *keys
    )
    return aggregate(non_skewed).union(
        aggregate(join_by_hash(df, keys, hot_keys, "left_semi"))
    )


def drop_duplicates_by_hash(df: DataFrame) -> DataFrame:
    """Deduplicate a wide table. A row with a unique hash has no duplicates, so only its hash is shuffled."""
    counts = df.groupBy(F.xxhash64(*df.columns).alias("_hash")).count()
    duplicate_hashes = write_scratch(
        counts.filter(F.col("count") > 1).select("_hash"), "repeated_rows"
    )
    if duplicate_hashes.row_count > BROADCAST_ROWS:
        return df.distinct()
    hashes = as_lookup_table(df.sparkSession, duplicate_hashes)
    unique_rows, candidates = (
        join_by_hash(df, df.columns, hashes, how) for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(candidates.distinct())
