import bisect
import random
from datetime import date
from itertools import product

import pytest

from reelmart.analytics import queries, sql
from tests.support import collect_rows, fetch_sql_rows, write_tables


@pytest.fixture(scope="module")
def large_data(tmp_path_factory) -> str:
    """Write a dataset with high enough cardinality that every sketch has to approximate."""
    rng = random.Random(6)
    films = [f"m{i}" for i in range(30_000)]
    frequent_performers = [f"regular{i}" for i in range(60) for _ in range(5 * i)]
    performers = (
        [f"p{i}" for i in range(100_000)]
        + frequent_performers
        + [""] * 40_000
        + [None] * 500
    )
    rng.shuffle(performers)
    tables = {
        "movies_staging": [
            (
                film,
                None,
                None,
                date(rng.choice([2000, 2001]), 1, 1),
                None,
                None,
                f"$ {rng.getrandbits(40)}",
                None,
                None,
            )
            for film in films
        ],
        "genres_staging": [
            (film, rng.choice(["Drama"] * 9 + ["Noir"])) for film in films
        ],
        "role_mapping_staging": [
            (rng.choice(films), person, "actor") for person in performers
        ],
    }
    return write_tables(tmp_path_factory.mktemp("large"), tables)


@pytest.fixture(params=["rough_data", "large_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_cast_reach_is_within_three_percent(spark, data):
    estimates = collect_rows(queries.approx_cast_reach(spark, data))
    exact_counts = {
        (genre, year): count
        for genre, year, count in fetch_sql_rows(data, sql.EXACT_CAST_REACH)
    }
    assert len(estimates) == len(exact_counts)
    assert {(genre, year): count for genre, year, count in estimates} == pytest.approx(
        exact_counts, rel=0.03
    )


def test_revenue_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    revenues = dict(fetch_sql_rows(data, sql.SORTED_REVENUES_PER_GENRE))
    estimates = sorted(collect_rows(queries.approx_revenue_quantiles(spark, data)))
    assert [row[:2] for row in estimates] == list(
        product(sorted(revenues), (25, 50, 75, 90, 99))
    )
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for genre, pct, num_films, revenue in estimates:
        min_rank = bisect.bisect_left(revenues[genre], revenue) + 1
        max_rank = bisect.bisect(revenues[genre], revenue)
        tolerance = num_films / 1_000 + 1
        assert num_films == len(revenues[genre]) and min_rank <= max_rank
        assert min_rank - tolerance <= num_films * pct / 100 <= max_rank + tolerance


def test_busiest_performers_include_all_heavy_hitters(spark, data):
    exact_counts = dict(fetch_sql_rows(data, sql.EXACT_CREDIT_COUNTS))
    total = sum(exact_counts.values())
    estimates = collect_rows(queries.approx_busiest_performers(spark, data))
    assert {
        person for person, count in exact_counts.items() if count >= total / 1_000
    } <= {person for person, *_ in estimates}
    for person, count, total_credits in estimates:
        assert total_credits == total
        assert (
            exact_counts[person] >= total / 2_000
            and abs(count - exact_counts[person]) <= total / 2_000
        )
