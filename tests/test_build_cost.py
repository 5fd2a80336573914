"""Tests for the shuffle and storage cost of writing a table."""

import pyarrow.parquet as pq
import pytest

from reelmart.operators import grouping
from reelmart.storage.parquet import Snapshot
from tests.support import assert_rows_equal, get_partition_sizes


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_removes_duplicates_but_keeps_hash_collisions(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(grouping, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        ("a", None),
        (None, "a"),
        (None, None),
        (None, None),
        ("b", "c"),
        ("b", "c"),
        ("d", "e"),
    ]
    assert_rows_equal(
        grouping.drop_duplicates_by_hash(
            spark.createDataFrame(rows, "one string, other string")
        ),
        set(rows),
    )


def test_unique_rows_are_not_shuffled(spark):
    assert (
        get_partition_sizes(
            grouping.drop_duplicates_by_hash(spark.range(0, 300, numPartitions=3))
        )
        == [100] * 3
    )


def test_snapshots_use_zstd_compression(spark, tmp_path):
    Snapshot.write(spark.range(100), str(tmp_path / "whole"))
    Snapshot.write_parts(spark.range(100), str(tmp_path / "parts"), "id", 2)
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    }
    assert codecs == {"ZSTD"}
