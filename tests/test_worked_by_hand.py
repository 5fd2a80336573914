"""Tests for analytics queries and quality checks against hand-computed results on a small synthetic catalogue.

The data has exact duplicates, conflicting rows, null keys, orphan keys, out-of-range ratings and ties. The cleaned films are:

    m1  Alpha II  2000-01-10  100 min  $1000  rated 8   70 votes  Drama, Noir  by p1
    m2  Beta      2000-03-10  300 min  $1000  rated 6   70 votes  Drama        by p1 and p2
    m3  Gamma     2002-03-10    0 min    $10  unrated    5 votes  Drama, Noir  by p1
    m4  nothing but a rating of 10                                             by the unknown p9
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reelmart.analytics import queries as analytics
from reelmart.plans import queries as plans
from reelmart.quality import queries as quality
from reelmart.quality.reconciliation import staged_row_outcomes
from reelmart.sources.catalogue import Catalogue
from tests.support import assert_rows_equal, collect_rows, write_tables

MOVIES = "movies_staging"
NAMES = "names_staging"
RATINGS = "ratings_staging"
GENRES = "genres_staging"
DIRECTING = "director_mapping_staging"
CAST = "role_mapping_staging"
JANUARY = date(2000, 1, 10)
MARCH = date(2000, 3, 10)
TWO_YEARS_ON = date(2002, 3, 10)
MULTI_COUNTRY_VALUE = "USA, UK,USA"
SIX, EIGHT, TEN = map(Decimal, ["6.0", "8.0", "10.0"])
TOO_HIGH = ("m1", Decimal("11.0"), 70, 11)
TOO_LOW = ("m3", Decimal("0.5"), 5, 0)

CATALOGUE = {
    MOVIES: [
        ("m1", "Alpha", 2000, JANUARY, 100, "USA", "$ 900", "en", "North"),
        ("m1", "Alpha II", 2001, JANUARY, 90, None, "$ 1 000", "en", "North"),
        *[
            (
                "m2",
                "Beta",
                2000,
                MARCH,
                300,
                MULTI_COUNTRY_VALUE,
                "$ 1000",
                "en, fr",
                "East",
            )
        ]
        * 2,
        ("m3", "Gamma", 2002, TWO_YEARS_ON, 0, "NULL", "$ 10", None, "NULL"),
        ("m4", None, None, None, None, None, "INR 5", "", None),
        (None, "Lost", 1999, JANUARY, 50, "UK", "$5", "en", "North"),
    ],
    NAMES: [
        ("p1", "Ada", 170, date(1960, 5, 5), "m1, m9,m1,"),
        ("p1", "Ann", None, date(1970, 5, 5), None),
        ("p2", "Ada", 180, None, "m2"),
        ("p3", "Cy", None, None, None),
        (None, "Nobody", 150, None, "m1"),
    ],
    RATINGS: [
        ("m1", EIGHT, 50, 8),
        TOO_HIGH,
        *[("m2", SIX, 70, 6)] * 2,
        TOO_LOW,
        ("m4", TEN, None, 10),
        ("M1", Decimal(1), 1, 1),
        (None, Decimal(5), 1, None),
    ],
    GENRES: [
        *[(film, "Drama") for film in ("m1", "m1", "m2", "m3")],
        *[("m1", "Noir"), ("m3", "Noir"), ("m9", "drama "), ("m4", None)],
    ],
    DIRECTING: [
        ("m1", "p1"),
        ("m1", "p1"),
        ("m2", "p1"),
        ("m3", "p1"),
        ("m2", "p2"),
        ("m4", "p9"),
        (None, "p2"),
    ],
    CAST: [
        *[(film, "p3", "actor") for film in ("m1", "m2", "m2", "m3")],
        *[("m1", "p2", "actor"), ("m2", "p2", "actor"), ("m2", "p2", "Actor")],
        *[("m1", "P3", "actor"), ("m4", None, "voice")],
    ],
    "rating_updates": [
        *[(1, datetime(2025, 1, 1, 23, 59), date(2025, 1, 2), *TOO_LOW)] * 2,
        (2, datetime(2025, 1, 1), date(2025, 1, 2), *TOO_LOW),
        (3, datetime(2025, 1, 1), date(2025, 1, 31), *TOO_LOW),
    ],
    "csv_lines": [
        (1, 1, "names.csv", 1, "a header,,tall,,"),
        (2, 1, "names.csv", 2, 'p1234567890,NULL,"5"" 2",,'),
        (3, 1, "names.csv", 3, "p2,Bo,tall,NULL,"),
        (4, 1, "names.csv", 4, "too,few"),
        (5, 1, "notes.txt", 2, "p3,,tall,,"),
    ],
}

EXPECTED_RESULTS = {
    analytics.film_overview: [
        ("m1", "Alpha II", JANUARY, EIGHT, "Drama|Noir", "Ann", 3),
        ("m2", "Beta", MARCH, SIX, "Drama", "Ada|Ann", 2),
        ("m3", "Gamma", TWO_YEARS_ON, None, "Drama|Noir", "Ann", 1),
        ("m4", None, None, TEN, None, None, 0),
    ],
    analytics.namesake_directors: [("Ada", "p1", 2, 3), ("Ada", "p2", 2, 1)],
    analytics.rating_cube: [
        *[
            (0, "Drama", 2000, "USA", 1, 8.0),
            (0, "Noir", 2000, "USA", 1, 8.0),
            (0, "Drama", 2000, MULTI_COUNTRY_VALUE, 1, 6.0),
        ],
        *[(1, "Drama", 2000, None, 2, 7.0), (1, "Noir", 2000, None, 1, 8.0)],
        *[
            (2, "Drama", None, "USA", 1, 8.0),
            (2, "Noir", None, "USA", 1, 8.0),
            (2, "Drama", None, MULTI_COUNTRY_VALUE, 1, 6.0),
        ],
        *[(3, "Drama", None, None, 2, 7.0), (3, "Noir", None, None, 1, 8.0)],
        *[
            (4, None, 2000, "USA", 1, 8.0),
            (4, None, 2000, MULTI_COUNTRY_VALUE, 1, 6.0),
            (5, None, 2000, None, 2, 7.0),
        ],
        *[
            (6, None, None, "USA", 1, 8.0),
            (6, None, None, MULTI_COUNTRY_VALUE, 1, 6.0),
            (7, None, None, None, 3, 8.0),
        ],
        *[(grouping_id, None, None, None, 1, 10.0) for grouping_id in range(7)],
    ],
    analytics.release_calendar_rollup: [
        *[
            (2000, 1, 10, 1, 1, 8.0),
            (2000, 3, 10, 1, 1, 6.0),
            (2002, 3, 10, 1, 0, None),
        ],
        *[
            (2000, 1, None, 1, 1, 8.0),
            (2000, 3, None, 1, 1, 6.0),
            (2002, 3, None, 1, 0, None),
        ],
        *[
            (2000, None, None, 2, 2, 7.0),
            (2002, None, None, 1, 0, None),
            (None, None, None, 3, 2, 7.0),
        ],
    ],
    analytics.genre_year_trends: [
        *[("Drama", 2000, 2, 1.0, 2, 7.0), ("Drama", 2002, 1, 1.0, 1, 7.0)],
        *[("Noir", 2000, 1, 0.5, 1, 8.0), ("Noir", 2002, 1, 1.0, 1, 8.0)],
    ],
    analytics.most_popular_films_per_genre: [
        ("Drama", 1, "m1", "Alpha II", 70, EIGHT),
        ("Drama", 2, "m2", "Beta", 70, SIX),
        ("Drama", 3, "m3", "Gamma", 5, None),
        ("Noir", 1, "m1", "Alpha II", 70, EIGHT),
        ("Noir", 2, "m3", "Gamma", 5, None),
    ],
    analytics.genre_pairs: [("Drama", "Noir", 2, 2 * 4 / (3 * 2), 8.0)],
    analytics.country_language_output: [
        *[("country", "USA", 2, 1, 1.5), ("country", "UK", 1, 0, 0.5)],
        *[("languages", "en", 2, 1, 1.5), ("languages", "fr", 1, 0, 0.5)],
    ],
    analytics.studio_revenue_ranking: [
        (2000, 1, "East", 1, 1000, 0.5),
        (2000, 2, "North", 1, 1000, 0.5),
    ],
    analytics.runtime_trends: [(2000, 2, 200.0, 200.0, 280.0, 300, 1)],
    analytics.rating_revenue_correlation: [
        ("Drama", 2, 1000.0, None),
        ("Noir", 1, 1000.0, None),
    ],
    analytics.director_scorecard: [
        ("p1", "Ann", 3, 2, 7.0, EIGHT, "m1"),
        ("p2", "Ada", 1, 1, 6.0, SIX, "m2"),
        ("p9", None, 1, 1, 10.0, TEN, "m4"),
    ],
    analytics.successful_director_traits: [
        (6, 1, 1.0, 180.0, None),
        (7, 1, 3.0, 170.0, 30.0),
        (10, 1, 1.0, None, None),
    ],
    analytics.director_career_steps: [
        ("p1", "m1", 1, JANUARY, None, EIGHT, None),
        ("p1", "m2", 2, MARCH, 60, SIX, 8.0),
        ("p1", "m3", 3, TWO_YEARS_ON, 730, None, 7.0),
        ("p2", "m2", 1, MARCH, None, SIX, None),
    ],
    analytics.top_performers_per_role: [
        ("actor", 1, "p2", "Ada", 2, 7.0),
        ("actor", 2, "p3", "Cy", 2, 7.0),
        ("Actor", 1, "p2", "Ada", 1, 6.0),
    ],
    analytics.known_for_resolution: [
        ("p1", "m1", "Alpha II", True, True, False),
        ("p1", "m9", None, False, False, False),
        ("p2", "m2", "Beta", True, True, True),
    ],
    plans.star_genre_year_summary: [
        ("Drama", 2000, 10, 2, 2, 2, 8.1, (8 + 11 + 6) / 3),
        ("Noir", 2000, 6, 1, 1, 2, 9.5, 9.5),
        *[(genre, 2002, 1, 1, 1, 1, 0.5, 0.5) for genre in ("Drama", "Noir")],
    ],
    quality.check_primary_keys: [
        *[(table, None, None, None, 1, 1, True) for table in (MOVIES, NAMES, RATINGS)],
        *[(table, "m1", None, None, 2, 2, False) for table in (MOVIES, RATINGS)],
        *[(table, "m2", None, None, 2, 1, False) for table in (MOVIES, RATINGS)],
        (NAMES, "p1", None, None, 2, 2, False),
        *[
            (GENRES, "m1", "Drama", None, 2, 1, False),
            (GENRES, "m4", None, None, 1, 1, True),
        ],
        *[
            (DIRECTING, "m1", "p1", None, 2, 1, False),
            (DIRECTING, None, "p2", None, 1, 1, True),
        ],
        *[
            (CAST, "m2", "p3", "actor", 2, 1, False),
            (CAST, "m4", None, "voice", 1, 1, True),
        ],
    ],
    quality.check_foreign_keys: [
        *[(RATINGS, "movie_id", "M1", 1), (GENRES, "movie_id", "m9", 1)],
        *[(DIRECTING, "name_id", "p9", 1), (CAST, "name_id", "P3", 1)],
    ],
    quality.check_csv_fields: [
        (2, "names.csv", "id", "too_long", "p1234567890"),
        (2, "names.csv", "name", "missing", None),
        (2, "names.csv", "height", "bad_type", '5" 2'),
        (3, "names.csv", "height", "bad_type", "tall"),
    ],
    quality.csv_field_problem_counts: [
        ("names.csv", "id", "too_long", 1),
        ("names.csv", "name", "missing", 1),
        ("names.csv", "height", "bad_type", 2),
    ],
    quality.check_rating_range: [(*TOO_HIGH, "too_high"), (*TOO_LOW, "too_low")],
    quality.median_ratings_off_scale: [(*TOO_HIGH, "too_high"), (*TOO_LOW, "too_low")],
    quality.check_release_years: [
        ("m1", 2001, JANUARY, 2000),
        (None, 1999, JANUARY, 2000),
    ],
    quality.staging_quality_summary: [
        *[(MOVIES, "primary_key", 7, 5), (NAMES, "primary_key", 5, 3)],
        *[
            (RATINGS, "primary_key", 8, 5),
            (RATINGS, "film_key", 8, 1),
            (RATINGS, "rating_range", 8, 2),
        ],
        *[(GENRES, "primary_key", 8, 3), (GENRES, "film_key", 8, 1)],
        *[
            (DIRECTING, "primary_key", 7, 3),
            (DIRECTING, "film_key", 7, 0),
            (DIRECTING, "person_key", 7, 1),
        ],
        *[
            (CAST, "primary_key", 9, 3),
            (CAST, "film_key", 9, 0),
            (CAST, "person_key", 9, 1),
        ],
    ],
    quality.usd_gross_amounts: [
        *[
            ("m1", "$ 900", "ok", 900),
            ("m1", "$ 1 000", "ok", 1000),
            ("m2", "$ 1000", "ok", 1000),
        ],
        *[
            ("m3", "$ 10", "ok", 10),
            ("m4", "INR 5", "not_dollar", None),
            (None, "$5", "unreadable", None),
        ],
    ],
    quality.orphan_key_repairs: [
        (RATINGS, "movie_id", "M1", 1, "m1"),
        (CAST, "name_id", "P3", 1, "p3"),
    ],
    quality.label_spelling_repairs: [
        ("genre", "drama ", 1, "Drama"),
        ("category", "Actor", 1, "actor"),
    ],
    quality.delivery_delays: [
        ("rating_updates", 1, 2, 1),
        ("rating_updates", 30, 1, 0),
    ],
    quality.repeated_film_ids: [
        ("m1", 2, 2, False),
        ("m2", 2, 1, False),
        (None, 1, 1, True),
    ],
    quality.incomplete_cast_credits: [("m4", None, "voice")],
    quality.unknown_rated_films: [("M1", 1)],
    plans.check_fact_keys: [
        ("dim_genres_genre_id", 21, 3, 0, 2, 2),
        ("dim_movies_movie_id", 21, 2, 0, 4, 0),
        ("dim_date_date_id", 21, 3, 0, 3, 0),
        ("dim_directors_director_id", 21, 3, 0, 2, 0),
        ("dim_roles_role_id", 21, 7, 0, 2, 0),
    ],
    plans.reconcile_star: [
        *[(MOVIES, "kept", 7, 6), (NAMES, "kept", 4, 4), (RATINGS, "kept", 6, 5)],
        *[(GENRES, "kept", 6, 5), (DIRECTING, "kept", 5, 4), (CAST, "kept", 7, 6)],
        *[
            (table, "null_key", 1, 1)
            for table in (NAMES, RATINGS, GENRES, DIRECTING, CAST)
        ],
        *[(table, "unknown_film", 1, 1) for table in (RATINGS, GENRES)],
        *[(table, "unknown_person", 1, 1) for table in (DIRECTING, CAST)],
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), CATALOGUE)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data, query):
    assert_rows_equal(query(spark, data), EXPECTED_RESULTS[query])


def test_staging_profile_reports_column_statistics(spark, data):
    profile = {
        (table, column): stats
        for table, column, *stats in collect_rows(quality.staging_profile(spark, data))
    }
    assert len(profile) == 25
    assert profile[MOVIES, "country"] == [7, 2, 4, 1, len(MULTI_COUNTRY_VALUE)]
    assert profile[MOVIES, "languages"] == [7, 1, 3, 1, 6]
    assert profile[MOVIES, "duration"] == [7, 1, 5, None, None]


def test_rating_correlation_uses_log_revenue(spark, tmp_path):
    films = {
        "m1": (2, "$ 10"),
        "m2": (4, "$ 1000"),
        "m3": (6, "$ 100"),
        "m4": (9, "$ 0"),
    }
    tables = {
        MOVIES: [
            (film, *[None] * 5, revenue, None, None)
            for film, (_, revenue) in films.items()
        ],
        RATINGS: [(film, Decimal(rating), 1, 1) for film, (rating, _) in films.items()],
        GENRES: [(film, "Drama") for film in films],
    }
    assert_rows_equal(
        analytics.rating_revenue_correlation(spark, write_tables(tmp_path, tables)),
        [("Drama", 3, 370.0, 0.5)],
    )


def test_reconciliation_reports_rows_missing_from_fact_table_as_unexplained(
    spark, data
):
    star = plans.build_temporary_star(spark, data)

    def read_with_missing_facts(name):
        return star.read(name).filter(
            "dim_movies_movie_id <> 'm3'" if name == "fact_ratings" else "true"
        )

    unexplained_df = staged_row_outcomes(
        Catalogue.read(spark, data), read_with_missing_facts
    ).filter("outcome = 'unexplained'")
    missing_counts = {RATINGS: 1, GENRES: 2, DIRECTING: 1, CAST: 1}
    assert_rows_equal(
        unexplained_df,
        [
            (table, "unexplained", count, count)
            for table, count in missing_counts.items()
        ],
    )
