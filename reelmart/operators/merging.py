"""Idempotent merges of a batch of changes into a stored table.

The stored table is only ever filtered by the batch's keys, so a small batch does not cause it to be shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import distinct_keys, null_safe_join, skew_join


def _deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], agg_fn: Callable[..., Column]
) -> DataFrame:
    """Keep one row per non-null key. Unlike a window, an aggregate reduces a hot key to one row before the shuffle."""
    selected_row = agg_fn(F.struct(*df.columns), F.struct(*order_by)).alias("_chosen")
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(selected_row)
        .select("_chosen.*")
    )


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    return _deduplicate_by_key(df, key, order_by, F.min_by)


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    return _deduplicate_by_key(df, key, order_by, F.max_by)


def new_members(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the rows to add to an insert-only (SCD type 0) dimension: those with a new, non-null key."""
    existing_keys = distinct_keys(
        skew_join(stored, distinct_keys(incoming, key), key, "left_semi"), key
    )
    return skew_join(
        incoming.filter(F.col(key).isNotNull()), existing_keys, key, "left_anti"
    ).select(incoming.columns)


def overwrite_members(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply an SCD type 1 merge: incoming rows replace all stored rows with the same key, using null-safe equality."""
    unchanged = null_safe_join(
        stored, incoming.select(*keys).distinct(), keys, "left_anti"
    )
    return unchanged.unionByName(incoming)


def upsert_latest(
    stored: DataFrame, updates: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert `updates`, keeping the single row with the highest version from either side for each updated key.

    Any update supersedes stored rows with a null version. Updates with a null key are ignored.
    """
    updated_keys = distinct_keys(updates, key)
    matched = skew_join(
        stored.filter(F.col(version_cols[0]).isNotNull()),
        updated_keys,
        key,
        "left_semi",
    )
    latest = last_per_key(
        updates.select(stored.columns).unionByName(matched), key, version_cols
    )
    return (
        skew_join(stored, updated_keys, key, "left_anti")
        .unionByName(latest)
        .select(stored.columns)
    )
