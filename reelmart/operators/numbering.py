"""Row numbers and running totals without sending a whole table, or a whole group, through a single task.

Rows are range-partitioned by their sort order, with `_slice` holding the partition id. Each partition is processed
independently and then offset by the preceding partitions, which takes one value per partition. Range bounds are
sampled, so the partitioned rows are checkpointed before anything is derived from them.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.session import task_count
from reelmart.storage.scratch import checkpoint

SortOrder = Sequence[Column | str]

# Maximum number of values that a task generates from one range at a time.
PIECE_LENGTH = 100_000


def ascending(*columns: str) -> list[Column]:
    """Return the mart's standard sort order: ascending, text by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def row_index_in_partition() -> Column:
    """Return each row's zero-based index in its partition: the low 33 bits of `monotonically_increasing_id`."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def sort_into_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort and checkpoint the rows so that their partitions are stable across reads and task retries."""
    return checkpoint(df.orderBy(*order_by))


def partition_offsets(
    sorted_df: DataFrame, length: Column, start: int, partition_col: str | None = None
) -> Column:
    """Return an array of per-partition offsets: `start` plus the total `length` of all preceding partitions.

    If rows have moved, `partition_col` names the column that holds their original partition id.
    """
    lengths = dict(
        sorted_df.groupBy(partition_col or F.spark_partition_id())
        .agg(F.sum(length))
        .collect()
    )
    offsets = accumulate(
        (lengths.get(index, 0) for index in range(max(lengths, default=0))),
        initial=start,
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")


def number_sorted_rows(
    sorted_df: DataFrame,
    name: str,
    after: int = 0,
    expand: Callable[[DataFrame], DataFrame] | None = None,
    length: Column | None = None,
) -> DataFrame:
    """Number the output of `sort_into_partitions`, or a filtered subset of it, as `number_rows` does.

    If given, `expand` must turn each row into `length` rows without a shuffle. Those rows are numbered instead.
    """
    offsets = partition_offsets(
        sorted_df, F.lit(1) if length is None else length, after + 1
    )
    df = expand(sorted_df) if expand else sorted_df
    return df.select(
        (offsets[F.spark_partition_id()] + row_index_in_partition()).alias(name), "*"
    )


def number_rows(
    df: DataFrame, order_by: SortOrder, name: str, after: int = 0
) -> DataFrame:
    """Prepend a gap-free 64-bit row number column, starting at `after` + 1.

    Tied rows land in the same partition, so use `number_rows_with_duplicates` if there may be many duplicates.
    """
    return number_sorted_rows(sort_into_partitions(df, order_by), name, after)


def assign_number_ranges(
    df: DataFrame,
    order_by: SortOrder,
    length: Column,
    first_col: str,
    last_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Assign each row a range of `length` numbers, `first_col` to `last_col`. Ranges are contiguous and start at 1.

    AQE sizes partitions by compressed bytes, so set the number of `partitions` for highly compressible rows.
    """
    ranged = checkpoint(
        df.repartitionByRange(partitions, *order_by)
        if partitions
        else df.repartitionByRange(*order_by)
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = partition_offsets(ranged, length, 0)[F.col("_slice")] + F.sum(length).over(
        running_window
    )
    tagged = ranged.withColumn("_slice", F.spark_partition_id())
    with_end = (
        tagged.repartitionById(partitions, F.col("_slice")) if partitions else tagged
    ).withColumn(last_col, end)
    return with_end.select(
        (F.col(last_col) - length + 1).alias(first_col), last_col, *df.columns
    )


def explode_ranges(
    df: DataFrame,
    first_col: str,
    last_col: str,
    name: str,
    piece_length: int = PIECE_LENGTH,
) -> DataFrame:
    """Explode each row into one row per number from `first_col` to `last_col`, inclusive.

    Ranges are split into chunks and distributed across all tasks first, so the exploded rows are never shuffled.
    """
    chunks = df.withColumn(
        "_start",
        F.explode(F.sequence(first_col, last_col, F.lit(piece_length).cast("long"))),
    )
    numbers = F.sequence(
        "_start", F.least(F.col("_start") + piece_length - 1, last_col)
    )
    repartitioned = chunks.repartition(task_count(df.sparkSession), *chunks.columns)
    return repartitioned.withColumn(name, F.explode(numbers)).drop("_start")


def number_rows_with_duplicates(df: DataFrame, name: str) -> DataFrame:
    """Number rows from 1 in ascending order of all columns. Duplicates are counted rather than shuffled."""
    counts = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    ranges = assign_number_ranges(
        counts, ascending(*df.columns), F.col("_copies"), "_first", "_last"
    )
    return explode_ranges(ranges, "_first", "_last", name).select(name, *df.columns)


def with_running_aggregates(
    df: DataFrame,
    group: str,
    order_by: SortOrder,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each non-null `group`, however large the group is.

    With no preceding values, the sum is 0 and the maximum is null.
    """
    maxima = maxima or {}
    aggs = [(name, F.sum, value) for name, value in sums.items()]
    aggs += [(name, F.max, value) for name, value in maxima.items()]
    partitioned = checkpoint(
        df.repartitionByRange(group, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(group).orderBy("_slice")
    prior_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = (
        partitioned.groupBy("_slice", group)
        .agg(*[agg_fn(value).alias(name) for name, agg_fn, value in aggs])
        .select(
            "_slice",
            group,
            F.row_number().over(group_window).alias("_part"),
            F.struct(
                *[
                    agg_fn(name).over(prior_partitions).alias(name)
                    for name, agg_fn, _ in aggs
                ]
            ).alias("_carried"),
        )
        .filter(F.col("_part") > 1)
    )

    prior_rows = (
        Window.partitionBy("_slice", group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.col("_carried")
    # Only a partition's first group can continue from an earlier one, so at most one row per partition is broadcast.
    return partitioned.join(F.broadcast(carry_df), ["_slice", group], "left").select(
        *df.columns,
        *[
            (
                F.zeroifnull(F.sum(value).over(prior_rows)) + F.zeroifnull(carry[name])
            ).alias(name)
            for name, value in sums.items()
        ],
        *[
            F.greatest(F.max(value).over(prior_rows), carry[name]).alias(name)
            for name, value in maxima.items()
        ],
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their one-based rank in `place`.

    Spark applies the limit before the shuffle too, so no group receives more than `k` rows from any task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return (
        df.withColumn("place", rank)
        .filter(F.col("place") <= k)
        .withColumn("place", F.col("place").cast("long"))
    )
