"""Many-to-many joins and cross products, partitioned by output size.

AQE splits tasks by input bytes, so it cannot detect a few rows that fan out into millions. Here a key whose product
is too large is distributed over a grid of cells. Each table is partitioned along its own dimension of the grid and
replicated along the others, so every combination occurs in exactly one cell (Afrati and Ullman, "Optimizing Joins in
a Map-Reduce Environment", 2010).

For `cross_product_by_key`, each table is an *axis* of two columns, the key and a value. All axes are shuffled once and
collected into *blocks* of one sorted array per axis, which are exploded only as the result is written. The product
itself is therefore never shuffled, sorted or deduplicated.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.grouping import frequent_keys, join_by_hash
from reelmart.operators.joins import null_safe_join, skew_join, union_all
from reelmart.operators.numbering import (
    ascending,
    sort_into_partitions,
    number_sorted_rows,
    number_rows,
    row_index_in_partition,
    partition_offsets,
)
from reelmart.session import LEAST_ROWS_PER_TASK, task_count
from reelmart.storage.parquet import observe_count
from reelmart.storage.scratch import checkpoint, materialize, write_scratch

# Approximate maximum number of output rows per block or grid cell.
BLOCK_ROWS = LEAST_ROWS_PER_TASK
# A join with at most this many matches per row is as evenly distributed as its input.
FAN_OUT = 16

# Limit on a key's grid cells per task. More would replicate rows without further balancing the load.
_CELLS_PER_TASK = 16


def spread_join(
    left: DataFrame, right: DataFrame, key: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, distributing the output of high fan-out keys across tasks.

    Counting keys takes an extra pass over the inputs, so materialize any input that is expensive to compute.
    """
    spark = left.sparkSession
    num_tasks = task_count(left.sparkSession)
    right_counts = right.groupBy(key).agg(F.count("*").alias("_right"))
    hot_keys = write_scratch(
        right_counts.filter(F.col("_right") > FAN_OUT), "busy_keys"
    )
    if not hot_keys.row_count:
        return skew_join(left, right, key)

    sizes = (
        left.groupBy(key)
        .agg(F.count("*").cast("double").alias("_left"))
        .join(hot_keys.read(spark), key)
    )
    num_cells = F.least(
        F.ceil(F.col("_left") * F.col("_right") / block_rows),
        F.lit(_CELLS_PER_TASK * num_tasks),
    )
    height = F.least(
        F.ceil(F.sqrt(num_cells * F.col("_left") / F.col("_right"))), num_cells
    )
    shapes = sizes.filter(num_cells > 1).select(
        key, height.alias("_row"), F.ceil(num_cells / height).alias("_column")
    )
    grids = materialize(shapes, "grids")

    def add_salts(df: DataFrame, hashed_dim: str, other: str) -> DataFrame:
        num_buckets, num_replicas = (
            F.coalesce(dim, F.lit(1)) for dim in (hashed_dim, other)
        )
        return (
            skew_join(df, grids, key, "left")
            .withColumn(hashed_dim, F.pmod(F.xxhash64(*df.columns), num_buckets))
            .withColumn(other, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
            .repartition(num_tasks, key, "_row", "_column")
        )

    joined = add_salts(left, "_row", "_column").join(
        add_salts(right, "_column", "_row"), [key, "_row", "_column"]
    )
    return joined.drop("_row", "_column")


def _union_axes(key: str, axes: Sequence[DataFrame]) -> DataFrame:
    """Union all axes, tagged by `_axis`. Null keys never match, so they are kept only for the first axis."""
    filtered_axes = [
        axes[0],
        *[axis.filter(F.col(key).isNotNull()) for axis in axes[1:]],
    ]
    return union_all(
        axis.withColumn("_axis", F.lit(index))
        for index, axis in enumerate(filtered_axes)
    )


def _collect_axis_values(
    entries: DataFrame, group_by: list[str], values: list[str]
) -> DataFrame:
    """Collect each group's distinct values per axis, sorted with null last. An empty axis gives an empty array."""
    all_null = F.coalesce(
        *[F.when(F.col(name).isNotNull(), False) for name in values], F.lit(True)
    )
    null_bitmask = F.bit_or(
        F.when(all_null, F.expr("shiftleft(1, _axis)")).otherwise(0)
    )

    def collect_axis(index: int, name: str) -> Column:
        nulls = F.array_repeat(
            F.lit(None), F.getbit(null_bitmask, F.lit(index)).cast("int")
        )
        return F.concat(F.sort_array(F.collect_set(name)), nulls).alias(name)

    return entries.groupBy(group_by).agg(
        *[collect_axis(index, name) for index, name in enumerate(values)]
    )


def _padded_axis_size(size: Column) -> Column:
    """Clamp an axis size to at least 1, since an axis with no values for a key still produces one row with a null."""
    return F.greatest(size, F.lit(1)).cast("long")


def _build_grid_blocks(
    skewed: DataFrame, key: str, values: list[str], block_rows: int
) -> DataFrame:
    """Split skewed keys into grid blocks, each with a chunk of every axis, its `_starts` and the full axis `_sizes`."""
    entries = _union_axes(
        key,
        [skewed.select(key, "_slice", F.explode(name).alias(name)) for name in values],
    )
    ranked = number_rows(entries, ascending(key, "_axis", *values), "_rank")
    axis_filters = [F.col("_axis") == index for index in range(len(values))]
    extents = ranked.groupBy(key).agg(
        F.array(
            *[_padded_axis_size(F.count_if(on_axis)) for on_axis in axis_filters]
        ).alias("_sizes"),
        F.array(
            *[F.min(F.when(on_axis, F.col("_rank"))) for on_axis in axis_filters]
        ).alias("_first_ranks"),
        F.min("_slice").alias("_slice"),
    )
    joined = null_safe_join(
        ranked.drop("_slice"),
        extents.filter(F.col("_first_ranks")[0].isNotNull()),
        [key],
        "inner",
    )

    sizes = [F.col("_sizes")[index] for index in range(len(values))]
    pos = F.col("_rank") - F.col("_first_ranks")[F.col("_axis")]
    # Raising every axis size to the same exponent gives chunk sizes whose product is `block_rows`.
    exponent = F.least(
        F.try_divide(F.lit(math.log(block_rows)), sum(map(F.log, sizes))), F.lit(1.0)
    )
    starts = [f"_start_{index}" for index in range(len(values))]
    for start, size, on_axis in zip(starts, sizes, axis_filters):
        chunk_size = F.floor(F.pow(size, exponent))
        cells = F.when(on_axis, F.array(pos - pos % chunk_size)).otherwise(
            F.sequence(F.lit(0), size - 1, chunk_size)
        )
        joined = joined.withColumn(start, F.explode(cells))
    grid = joined.withColumn("_starts", F.array(*starts)).repartition(
        task_count(skewed.sparkSession), key, "_starts"
    )
    return _collect_axis_values(grid, [key, "_starts", "_sizes", "_slice"], values)


def _build_blocks(
    key: str, axes: Sequence[DataFrame], block_rows: int, sources: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return one block per non-skewed key, sorted by key, and the grid blocks of skewed keys (None if there are none).

    A grid block's `_slice` is the partition of the non-skewed blocks that its key sorts into.
    """
    values = [axis.drop(key).columns[0] for axis in axes]
    entries = _union_axes(key, axes).withColumn("_salt", F.lit(None).cast("long"))
    # A hash collision is harmless: it only sends a non-skewed key down the slower path.
    hot_keys = frequent_keys(entries if sources is None else sources, [key], block_rows)
    if hot_keys is not None:
        # Duplicate values would share a salt, so deduplicate them, starting map-side.
        salt = F.pmod(F.xxhash64(*values), F.ceil(F.col("_rows") / block_rows))
        salted = (
            join_by_hash(entries, [key], hot_keys, "inner")
            .withColumn("_salt", salt)
            .select(entries.columns)
        )
        entries = join_by_hash(entries, [key], hot_keys, "left_anti").union(
            salted.distinct()
        )

    product_size = math.prod(
        _padded_axis_size(F.size(name)).cast("double") for name in values
    )
    is_skewed = F.col("_salt").isNotNull() | (product_size > block_rows)
    # Range partitioning lets a single shuffle both aggregate and sort the blocks.
    order = ascending(key, "_salt")
    blocks, get_skewed_count = observe_count(
        _collect_axis_values(
            entries.repartitionByRange(*order), [key, "_salt"], values
        ),
        is_skewed,
    )
    # The axes are computed only for this checkpoint. Everything downstream reads from it.
    blocks = sort_into_partitions(blocks, order)
    non_skewed = blocks.filter(~is_skewed & (F.size(values[0]) > 0)).select(
        key, *values
    )
    if not get_skewed_count():
        return non_skewed, None
    skewed = materialize(
        blocks.filter(is_skewed).withColumn("_slice", F.spark_partition_id()),
        "crowded_blocks",
    )
    return non_skewed, _build_grid_blocks(skewed, key, values, block_rows)


def _explode_blocks(blocks: DataFrame, values: Sequence[str]) -> DataFrame:
    for name in values:
        blocks = blocks.withColumn(name, F.explode_outer(name))
    return blocks


def cross_product_by_key(
    key: str,
    axes: Sequence[DataFrame],
    block_rows: int = BLOCK_ROWS,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct rows of the first axis left-joined to all the others.

    Hot keys are detected first. If the axes are expensive to compute, pass `sources` to scan for them instead:
    any table with at least as many rows per key as the longest axis.
    """
    blocks, grid = _build_blocks(key, axes, block_rows, sources)
    return _explode_blocks(
        blocks if grid is None else blocks.union(grid.select(blocks.columns)),
        blocks.columns[1:],
    )


def _sorts_before(key: Column, other: Column) -> Column:
    """Return whether `key` sorts before `other` in `ascending` order."""
    return F.coalesce(key < other, key.isNotNull())


def _assign_start_offsets(
    blocks: DataFrame, skewed_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Assign start offsets to the sorted `blocks` without shuffling them, reserving ranges for `skewed_keys`.

    Both inputs need a `_length` column. A skewed key's rows are numbered from its `_first`. A non-skewed row's number
    is its block's `_first` plus its index among the partition's non-skewed rows. Skewed keys are broadcast, since
    there is at most one for every block's worth of rows.
    """
    blocks = blocks.withColumn("_slice", F.spark_partition_id())
    keys = blocks.select(skewed_keys.columns).union(skewed_keys)
    offset = partition_offsets(keys, F.col("_length"), 1, "_slice")[F.col("_slice")]
    gaps = skewed_keys.select("_slice", F.struct(key, "_length").alias("_gap"))

    def length_if_before(entry: Column, target: Column) -> Column:
        return F.when(
            _sorts_before(entry[key], target[key]), entry["_length"]
        ).otherwise(0)

    row, gap = F.struct(key, "_length"), F.col("_gap")
    by_gap = keys.join(F.broadcast(gaps), "_slice").groupBy(
        "_slice", gap[key].alias("_key")
    )
    starts = (
        by_gap.agg((offset + F.sum(length_if_before(row, gap))).alias("_first"))
        .drop("_slice")
        .toDF(key, "_first")
    )
    partition_gaps = F.broadcast(
        gaps.groupBy("_slice").agg(F.collect_list("_gap").alias("_gaps"))
    )
    reserved = F.aggregate(
        "_gaps",
        F.lit(0).cast("long"),
        lambda acc, other: acc + length_if_before(other, row),
    )
    return (
        blocks.join(partition_gaps, "_slice", "left").withColumn(
            "_first", offset + F.zeroifnull(reserved)
        ),
        starts,
    )


def numbered_cross_product_by_key(
    key: str,
    axes: Sequence[DataFrame],
    name: str,
    block_rows: int = BLOCK_ROWS,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Return `cross_product_by_key` with gap-free row numbers from 1, ordered by key and then each axis, nulls last."""
    blocks, grid = _build_blocks(key, axes, block_rows, sources)
    values = blocks.columns[1:]
    axis_sizes = [_padded_axis_size(F.size(value)) for value in values]
    if grid is None:
        expand = partial(_explode_blocks, values=values)
        return number_sorted_rows(
            blocks, name, expand=expand, length=math.prod(axis_sizes)
        )

    # Grid blocks interleave in sort order, so each key gets a number range and each row computes its offset within it.
    length = math.prod(F.col("_sizes")[index] for index in range(len(values)))
    grid = checkpoint(grid)
    skewed_keys = materialize(
        grid.select(key, "_slice", length.alias("_length")).distinct(), "crowded_keys"
    )
    blocks, starts = _assign_start_offsets(
        blocks.withColumn("_length", math.prod(axis_sizes)), skewed_keys, key
    )
    cells = null_safe_join(grid, materialize(starts, "crowded_ranges"), [key], "inner")
    skewed = cells.repartition(task_count(grid.sparkSession), key, "_starts")
    offset = F.lit(0)
    for index, value in enumerate(values):
        other_cols = skewed.drop(value).columns
        skewed = skewed.select(
            *other_cols, F.posexplode_outer(value).alias(f"_place_{index}", value)
        )
        offset = (
            offset * F.col("_sizes")[index]
            + F.col("_starts")[index]
            + F.zeroifnull(f"_place_{index}")
        )
    non_skewed = _explode_blocks(blocks, values).select(
        (F.col("_first") + row_index_in_partition()).alias(name), key, *values
    )
    return non_skewed.union(skewed.select(F.col("_first") + offset, key, *values))
