import itertools
import random

import pytest
from pyspark.sql import functions as F

from reelmart.operators.joins import skew_join
from reelmart.operators.merging import new_members, overwrite_members, upsert_latest
from reelmart.operators.numbering import (
    ascending,
    explode_ranges,
    number_rows_with_duplicates,
    assign_number_ranges,
    number_rows,
    top_per_group,
    with_running_aggregates,
)
from reelmart.operators.products import (
    cross_product_by_key,
    numbered_cross_product_by_key,
    spread_join,
)
from tests.support import (
    assert_rows_equal,
    get_partition_sizes,
    get_physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]


def get_max_partition_size(df) -> int:
    return max(get_partition_sizes(df))


def test_rows_are_numbered_by_code_point_with_nulls_last(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, "", "a", "B", "é", "\uffff", "🎬"]),
            rng.choice([None, 1, 2, 3]),
        )
        for _ in range(500)
    ]
    numbered_df = number_rows(
        spark.createDataFrame(rows, "text string, n long"),
        ascending("text", "n"),
        "id",
        2**40,
    )
    assert_rows_equal(
        numbered_df,
        [
            (number, *row)
            for number, row in enumerate(sorted(rows, key=nulls_last), 2**40 + 1)
        ],
    )
    assert (
        "SinglePartition" not in get_physical_plan(numbered_df)
        and get_max_partition_size(numbered_df) < 200
    )


def test_row_numbers_are_stable_across_downstream_filters_unions_and_joins(spark):
    numbered_df = number_rows(spark.range(1_000), ["id"], "number")
    expected = [(value + 1, value) for value in range(0, 1_000, 3)]
    assert_rows_equal(numbered_df.filter("id % 3 = 0"), expected)
    assert_rows_equal(
        numbered_df.union(numbered_df).coalesce(1).filter("id % 3 = 0"), expected * 2
    )
    assert_rows_equal(
        numbered_df.join(spark.range(0, 1_000, 3), "id", "left_semi").select(
            "number", "id"
        ),
        expected,
    )
    assert number_rows(spark.range(0), ["id"], "number").isEmpty()


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df = number_rows(
        spark.range(1_000).selectExpr("uuid() AS text"), ["text"], "id"
    )
    expected = collect_rows(numbered_df.select("*"))
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(numbered_df.select("*"), expected)


def test_duplicate_rows_are_numbered_across_partitions(spark):
    df = spark.range(3_000_000).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'a' ELSE 'hot' END AS text"
    )
    numbered_df = number_rows_with_duplicates(df, "id")
    id_stats_df = numbered_df.groupBy("text").agg(F.min("id"), F.max("id"), F.sum("id"))
    assert_rows_equal(
        id_stats_df,
        [
            ("a", 1, 1, 1),
            ("hot", 2, 2_999_999, sum(range(2, 3_000_000))),
            (None, *[3_000_000] * 3),
        ],
    )
    assert get_max_partition_size(numbered_df) < 1_000_000


def test_number_ranges_are_contiguous_and_explode_in_chunks(spark):
    lengths = [1, 700, 2, 1, 30, 5, 1, 1, 9, 250]
    df = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    ranges_df = assign_number_ranges(df, ["id"], F.col("length"), "first", "last")
    exploded_df = explode_ranges(
        ranges_df, "first", "last", "number", piece_length=16
    ).select("number", "id")
    assert_rows_equal(
        exploded_df,
        enumerate(
            (row_id for row_id, length in enumerate(lengths) for _ in range(length)), 1
        ),
    )
    assert get_max_partition_size(exploded_df) < 350


def test_running_aggregates_carry_across_partitions_of_skewed_group(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + list("abxyz")), step, rng.choice([None, 1, 5, 9]))
        for step in range(400)
    ]
    df = spark.createDataFrame(rows, "who string, step long, value long")
    result_df = with_running_aggregates(
        df,
        "who",
        ["step"],
        sums={"total": F.col("value")},
        maxima={"peak": F.col("value")},
    )
    expected = []
    for key, step, value in rows:
        preceding = [
            v
            for other_key, other_step, v in rows
            if other_key == key and other_step < step and v is not None
        ]
        expected.append(
            (key, step, value, sum(preceding), max(preceding, default=None))
        )
    assert_rows_equal(result_df, expected)


def test_group_limits_apply_before_the_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("odd", F.col("id") % 2), ["odd"], [F.desc("id")], 2
    )
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]


@pytest.mark.parametrize(
    ("how", "keys"),
    [("inner", 15_000), ("left", 25_001), ("left_semi", 15_000), ("left_anti", 10_001)],
)
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, how, keys
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    joined_df = skew_join(
        df, df.groupBy("key").count().filter("key + count < 30000"), "key", how
    )
    aggregated_df = joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
    assert len(collect_rows(aggregated_df)) == keys
    assert "skew=true" in get_physical_plan(aggregated_df)


@pytest.mark.parametrize("block_rows", [1_000, 12, 2])
def test_cross_product_matches_distinct_left_joins(spark, block_rows):
    rng = random.Random(4)
    keys = [None, "hot", "hot", "hot", "hot", *"abcdefgh"]
    tables = [
        [(rng.choice(keys), rng.choice([None, *range(size)])) for _ in range(size)]
        for size in (14, 9, 60)
    ]
    tables[0] += [(None, 1)] * 20 + [("lonely", i) for i in range(20)]
    tables[2] += [("unmatched", i) for i in range(20)]
    expected = []
    for key in {key for key, _ in tables[0]}:
        left_values = {value for row_key, value in tables[0] if row_key == key}
        right_values = [
            {value for row_key, value in table if key and row_key == key} or {None}
            for table in tables[1:]
        ]
        expected += itertools.product([key], left_values, *right_values)

    dfs = [
        spark.createDataFrame(table, f"key string, v{index} long")
        for index, table in enumerate(tables)
    ]
    assert_rows_equal(cross_product_by_key("key", dfs, block_rows), expected)
    expected_numbered = [
        (number, *row) for number, row in enumerate(sorted(expected, key=nulls_last), 1)
    ]
    assert_rows_equal(
        numbered_cross_product_by_key("key", dfs, "id", block_rows), expected_numbered
    )


def test_cross_product_distributes_hot_key_across_partitions(spark):
    dfs = [
        spark.range(size).selectExpr("'hot' AS key", f"id AS v{size}")
        for size in (3, 200, 500)
    ]
    assert (
        get_max_partition_size(cross_product_by_key("key", dfs, block_rows=50))
        < 3 * 200 * 500 / 3
    )


def test_key_with_few_rows_but_large_cross_product_is_distributed_and_numbered_in_order(
    spark,
):
    sizes = (20, 300, 600)
    small_keys_df = spark.range(50).selectExpr(
        "concat(if(id < 25, 'a', 'z'), id) AS key", "id"
    )
    dfs = [
        spark.range(size)
        .selectExpr("'hot'", "id")
        .union(small_keys_df)
        .toDF("key", f"v{size}")
        for size in sizes
    ]
    numbered_df = numbered_cross_product_by_key("key", dfs, "id")
    for result_df in (cross_product_by_key("key", dfs), numbered_df):
        partition_sizes = get_partition_sizes(result_df)
        assert (
            sum(partition_sizes) == 3_600_050
            and max(partition_sizes) < sum(partition_sizes) / 3
        )
    assert (
        numbered_df.filter(
            "key = 'hot' AND id = 26 + (v20 * 300 + v300) * 600 + v600"
        ).count()
        == 3_600_000
    )
    assert_rows_equal(
        numbered_df.filter("key > 'z'").select("id"),
        [(number,) for number in range(3_600_026, 3_600_051)],
    )


@pytest.mark.parametrize("block_rows", [10**6, 30])
def test_spread_join_matches_inner_join(spark, block_rows):
    rng = random.Random(6)
    keys = [None, *["hot"] * 6, *"abcdef"]
    left, right = (
        [(rng.choice(keys), rng.choice([None, *range(40)])) for _ in range(90)]
        for _ in range(2)
    )
    expected = [
        (key, left_val, right_val)
        for key, left_val in left
        for right_key, right_val in right
        if key and key == right_key
    ]
    dfs = spark.createDataFrame(left, "key string, one long"), spark.createDataFrame(
        right, "key string, other long"
    )
    assert_rows_equal(spread_join(*dfs, "key", block_rows), expected)


def test_insert_overwrite_and_upsert_merges(spark):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key string, version long, value string")

    target_df = make_df(
        ("a", None, "x"),
        ("a", None, "y"),
        ("b", 5, "kept"),
        ("c", None, "z"),
        (None, None, "keyless"),
    )
    updates_df = make_df(
        ("a", 1, None),
        ("b", 4, "late"),
        ("d", 1, "old"),
        ("d", 2, "new"),
        (None, 9, "ignored"),
    )

    assert_rows_equal(
        new_members(target_df, updates_df, "key"), [("d", 1, "old"), ("d", 2, "new")]
    )
    assert_rows_equal(
        overwrite_members(target_df, updates_df, ["key"]),
        [("c", None, "z"), *collect_rows(updates_df)],
    )
    merged = [
        ("a", 1, None),
        ("b", 5, "kept"),
        ("c", None, "z"),
        ("d", 2, "new"),
        (None, None, "keyless"),
    ]
    assert_rows_equal(upsert_latest(target_df, updates_df, "key", ["version"]), merged)
    assert_rows_equal(
        upsert_latest(make_df(*merged), updates_df, "key", ["version"]), merged
    )
