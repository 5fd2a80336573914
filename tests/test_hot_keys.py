"""Check that large-table query plans return exact results when one hot key accounts for a third of a table,
and that the join output for that key is distributed across many tasks."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.analytics import queries as analytics
from reelmart.analytics.sql import DIRECTOR_CAREER_STEPS
from reelmart.models import casting
from reelmart.models import queries as models
from reelmart.network import partners, similar_films
from reelmart.network import queries as network
from reelmart.operators.products import spread_join
from reelmart.plans import queries as plans
from reelmart.plans.sql import REFRESH_FACT_RATINGS
from reelmart.sources.catalogue import SCHEMAS
from reelmart.star import queries as star
from reelmart.star import reports
from reelmart.star.sql import FACT_FANOUT_FORECAST, FACT_RATINGS
from tests.support import (
    assert_matches_sql,
    get_partition_sizes,
    fetch_sql_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed_data(rough_data, tmp_path_factory) -> str:
    """Assign a third of all cast credits to one rated film and a third of all directing credits to one person."""
    tables = {name: fetch_sql_rows(rough_data, f"FROM {name}") for name in SCHEMAS}
    ((hot_film,),) = fetch_sql_rows(
        rough_data,
        "SELECT min(movie_id) FROM rating_updates JOIN ratings_staging USING (movie_id)",
    )
    cast_credits = tables["role_mapping_staging"]
    director_credits = tables["director_mapping_staging"]
    cast_credits[::3] = [
        (hot_film, person, category) for _, person, category in cast_credits[::3]
    ]
    director_credits[::3] = [(film, "hot") for film, _ in director_credits[::3]]
    return write_tables(tmp_path_factory.mktemp("skewed"), tables)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(star.fact_ratings, FACT_RATINGS, id="fact"),
        pytest.param(
            plans.refresh_fact_ratings, REFRESH_FACT_RATINGS, id="refreshed fact"
        ),
        pytest.param(
            analytics.director_career_steps, DIRECTOR_CAREER_STEPS, id="careers"
        ),
    ],
)
def test_query_matches_reference_sql(spark, skewed_data, query, sql):
    assert_matches_sql(query(spark, skewed_data), skewed_data, sql)


def test_literal_fact_row_count_matches_forecast(spark, skewed_data):
    ((forecast,),) = fetch_sql_rows(
        skewed_data, f"SELECT sum(literal_rows) FROM ({FACT_FANOUT_FORECAST})"
    )
    assert (
        star.fact_ratings_literal(spark, skewed_data)
        .agg(F.max("last_rating_id"))
        .first()[0]
        == forecast
    )


def _make_skewed_film_tables(
    num_directors: int, num_performers: int, num_films: int = 1
) -> dict[str, list[tuple]]:
    film_ids = [f"m{film}" for film in range(num_films)]
    return {
        "movies_staging": [(film, None, 1990, *[None] * 6) for film in film_ids],
        "director_mapping_staging": [
            (film, f"d{person}") for film in film_ids for person in range(num_directors)
        ],
        "role_mapping_staging": [
            (film, f"p{person}", None)
            for film in film_ids
            for person in range(num_performers)
        ],
    }


def _make_distinct_filmography_tables() -> dict[str, list[tuple]]:
    """Give each person a distinct filmography so that no credits can be pruned before the join."""
    cast = [
        (f"m{bit}", f"p{person}", None)
        for bit in range(10)
        for person in range(1024)
        if person >> bit & 1
    ]
    return {"role_mapping_staging": cast}


def _make_shared_cast_tables() -> dict[str, list[tuple]]:
    return {
        "role_mapping_staging": [
            (f"m{film}", person, None) for film in range(900) for person in "abc"
        ]
    }


def _make_duplicate_id_tables() -> dict[str, list[tuple]]:
    film_ids = [f"m{film}" for film in range(1_500)]
    return {
        "movies_staging": [(film, *[None] * 8) for film in film_ids],
        "ratings_staging": [(film, Decimal(5), 1, 5) for film in film_ids],
        "director_mapping_staging": [(film, "hot") for film in film_ids],
        "names_staging": [("hot", f"Name {i}", None, None, None) for i in range(1_000)],
    }


@pytest.mark.parametrize(
    ("module", "query", "tables"),
    [
        pytest.param(
            casting,
            models.recommend_performers,
            _make_skewed_film_tables(400, 3_000),
            id="recommendations",
        ),
        pytest.param(
            partners,
            network.director_performer_partnerships,
            _make_skewed_film_tables(400, 3_000, 3),
            id="partners",
        ),
        pytest.param(
            partners,
            network.frequent_costars,
            _make_distinct_filmography_tables(),
            id="co-stars",
        ),
        pytest.param(
            similar_films,
            network.similar_films_by_credits,
            _make_shared_cast_tables(),
            id="similar films",
        ),
        pytest.param(
            reports,
            star.most_prolific_directors,
            _make_duplicate_id_tables(),
            id="prolific directors",
        ),
    ],
)
def test_skewed_join_output_is_spread_across_partitions(
    spark, tmp_path, monkeypatch, configure, module, query, tables
):
    """Interrupt the query at its first `spread_join`, with AQE allowed to coalesce small input partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")

    def measure_join_and_interrupt(*args):
        raise InterruptedError(get_partition_sizes(spread_join(*args)))

    monkeypatch.setattr(module, "spread_join", measure_join_and_interrupt)
    with pytest.raises(InterruptedError) as exc_info:
        query(spark, write_tables(tmp_path, tables))
    (sizes,) = exc_info.value.args
    assert sum(sizes) > 800_000 and max(sizes) < sum(sizes) / 3
