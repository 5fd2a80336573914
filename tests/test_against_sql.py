"""Check that every query expressible in SQL matches the rows and schema of its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from reelmart.cli import discover_queries
from reelmart.star import extracts_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()

# These are tested separately using brute-force results, error bounds or holdout accuracy.
QUERIES_WITHOUT_SQL = {
    "approx_cast_reach",
    "approx_revenue_quantiles",
    "approx_busiest_performers",
    "predict_film_rating",
    "estimate_missing_gross",
    "suggest_film_genres",
    "director_segments",
    "recommend_performers",
}


def get_reference_sql(name: str) -> str:
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(extracts_sql, name.upper(), None) or getattr(
        import_module(f"{package}.sql"), name.upper()
    )


def compare(spark, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, get_reference_sql(name))
    for slow_operator in ("Python", "CartesianProduct", "NestedLoopJoin"):
        assert slow_operator not in get_physical_plan(result_df)


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_data) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since query planning dominates runtime on small tables."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, spark, rough_data, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
