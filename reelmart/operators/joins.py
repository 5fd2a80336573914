"""Joins that stay parallel when the join key is heavily skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ANY_PARTITION_COUNT = 2**31 - 1


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join so that adaptive query execution (AQE) can split hot keys. A small side is still broadcast.

    Spark splits a skewed partition only if both inputs come straight from a shuffle and nothing downstream
    relies on the join's partitioning, which rules out the common case of joining to an aggregate on the same key.
    Coalescing to an unreachable partition count moves no data, but stops the planner from reusing a
    partitioning. In an outer, semi or anti join only the left side can be split, so put the many side on the left.
    """
    joined = left.coalesce(_ANY_PARTITION_COUNT).join(
        right.coalesce(_ANY_PARTITION_COUNT), on, how
    )
    return joined.coalesce(_ANY_PARTITION_COUNT)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a `skew_join` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return skew_join(left, right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def distinct_keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Return a column's distinct non-null values, for use as a lookup that adds no fan-out or skew to a join."""
    return (
        df.select(F.col(column).alias(alias or column))
        .filter(F.col(alias or column).isNotNull())
        .distinct()
    )


def flag_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a non-null boolean `flag_col` marking rows that match the distinct `keys`, joined on all their columns."""
    joined = skew_join(df, keys.withColumn(flag_col, F.lit(True)), keys.columns, "left")
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())
