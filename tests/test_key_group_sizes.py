"""Check that partition sizes in key validation stay bounded as the table grows."""

from reelmart import session
from reelmart.operators import grouping
from reelmart.quality import rules
from tests.support import assert_rows_equal, get_partition_sizes


def test_key_group_partition_sizes_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(session, "MOST_ROWS_PER_TASK", 1_000)
    sizes = get_partition_sizes(
        rules.key_groups(
            spark.range(20_000).selectExpr("id", "id % 7 AS value"), ["id"]
        )
    )
    assert sum(sizes) == 20_000 and max(sizes) < 1_300


def test_counts_violations_for_hot_and_regular_keys(spark, monkeypatch):
    monkeypatch.setattr(grouping, "LEAST_ROWS_PER_TASK", 50)
    key_expr = "CASE WHEN id < 300 THEN NULL WHEN id < 400 THEN 0 WHEN id < 402 THEN 1 ELSE id END AS key"
    violations_df = rules.key_violations(
        spark.range(1_000).selectExpr(key_expr, "id % 7 AS value"), ["key"]
    )
    assert_rows_equal(
        violations_df, [(None, 300, 7, True), (0, 100, 7, False), (1, 2, 2, False)]
    )
