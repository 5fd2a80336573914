"""Tests for the shuffle cost of building and refreshing the fact table. All test data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

from reelmart.operators import numbering, products
from reelmart.operators.grouping import frequent_keys, join_by_hash
from reelmart.plans import queries as plans
from reelmart.plans.sql import REFRESH_FACT_RATINGS
from reelmart.star import changes
from reelmart.storage import scratch
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    write_tables,
)


def test_frequent_keys_uses_exact_counts(spark):
    df = spark.range(5_000).selectExpr(
        "CASE WHEN id < 101 THEN NULL WHEN id < 201 THEN 0 ELSE id END AS key"
    )
    hot_keys = frequent_keys(df, ["key"], 100)
    assert_rows_equal(
        join_by_hash(df, ["key"], hot_keys, "inner").distinct(), [(None, 101)]
    )
    assert frequent_keys(df, ["key"], 101) is None


def test_blocks_are_grouped_and_sorted_in_one_shuffle(spark, monkeypatch):
    physical_plans = []
    for module in (numbering, products):
        monkeypatch.setattr(
            module,
            "checkpoint",
            lambda df: physical_plans.append(get_physical_plan(df))
            or scratch.checkpoint(df),
        )
    dfs = [
        spark.range(size).selectExpr("id % 3 AS key", f"id AS v{size}")
        for size in (3, 6)
    ]
    assert products.numbered_cross_product_by_key("key", dfs, "id").count() == 6
    assert "".join(physical_plans).count("Exchange ") == 1


def test_high_fanout_films_are_refreshed_without_rejoining_stored_fact(
    spark, tmp_path, monkeypatch
):
    films = ["same", "rerated", "recast", "unrated", None]
    people = [f"p{i}" for i in range(12)]
    change_times = (datetime(2025, 1, 1), date(2025, 1, 2))
    new_roles = [
        ("recast", "p0"),
        ("recast", "stranger"),
        ("small", "p3"),
        ("unrated", "p0"),
    ]
    tables = {
        "names_staging": [(person, "Name", None, None, None) for person in people],
        "ratings_staging": [
            (film, None, 1, 5) for film in [*films, "small"] if film != "unrated"
        ],
        "genres_staging": [
            (film, genre) for film in films for genre in ("Drama", None)
        ],
        "role_mapping_staging": [
            (film, person, None) for film in films for person in people[1:]
        ],
        "rating_updates": [(1, *change_times, "rerated", Decimal(7), 1, 7)],
        "mapping_updates": [
            (n, *change_times, "role", film, None, person, None)
            for n, (film, person) in enumerate(new_roles)
        ],
    }
    data = write_tables(tmp_path, tables)
    results = []
    original_refresh = changes.refreshed_fact
    monkeypatch.setattr(changes, "BLOCK_ROWS", 10)
    monkeypatch.setattr(
        changes,
        "refreshed_fact",
        lambda *args: results.append(original_refresh(*args)) or results[0],
    )
    assert_matches_sql(
        plans.refresh_fact_ratings(spark, data), data, REFRESH_FACT_RATINGS
    )
    assert "Join" not in get_physical_plan(results[0])
