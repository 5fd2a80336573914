"""Each model must outperform a naive baseline on the holdout set."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.models import genre_suggestions, queries, regression, sql
from reelmart.models.casting import recommended_performers
from reelmart.sources.catalogue import Catalogue
from reelmart.sources.schemas import GENRES, MOVIES, RATINGS
from tests.support import (
    assert_rows_equal,
    collect_rows,
    get_sample_dir,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def data() -> str:
    return get_sample_dir("sf0.01")


def is_training_year(year) -> bool:
    return year is not None and year < 2020


def compute_relative_error(actual, predicted, train_labels) -> float:
    actual = np.array(actual, dtype=float)
    predicted = np.array(predicted)
    return np.linalg.norm(actual - predicted) / np.linalg.norm(
        actual - np.array(train_labels, dtype=float).mean()
    )


def overwrite_holdout_values(
    catalogue: Catalogue, table, column: str, value
) -> Catalogue:
    """Return a catalogue with one column overwritten for all holdout films, to check for data leakage."""
    key = table.columns[0]
    flags_df = facts.films(catalogue.movies).select(
        F.col("movie_id").alias(key), (F.col("year") >= 2020).alias("recent")
    )
    new_value = F.when(F.col("recent"), value).otherwise(F.col(column))
    df = (
        catalogue[table]
        .join(flags_df, key, "left")
        .withColumn(column, new_value)
        .select(table.columns)
        .to(table.schema)
    )
    return Catalogue(
        lambda requested: df if requested == table else catalogue[requested]
    )


def test_rating_predictions_beat_baseline_without_leakage(spark, data):
    films = fetch_sql_rows(data, sql.FILM_RATINGS)
    rows = collect_rows(queries.predict_film_rating(spark, data))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(film, rating) for film, year, rating in films if year and year >= 2020],
    )
    assert all(1 <= predicted <= 10 for *_, predicted in rows)
    _, actual, predicted = zip(*[row for row in rows if row[1] is not None])
    train_ratings = [
        rating
        for _, year, rating in films
        if is_training_year(year) and rating is not None
    ]
    assert compute_relative_error(actual, predicted, train_ratings) <= 0.9

    altered = overwrite_holdout_values(
        Catalogue.read(spark, data), RATINGS, "avg_rating", Decimal("2.0")
    )
    assert_rows_equal(
        regression.predict_ratings(altered).drop("rating"),
        [(film, pred) for film, _, pred in rows],
    )


def test_revenue_estimates_beat_baseline_without_leakage(spark, data):
    films = fetch_sql_rows(data, sql.FILM_REVENUES)
    train_revenues = {
        film: revenue
        for film, year, revenue in films
        if is_training_year(year) and revenue
    }
    rows = collect_rows(queries.estimate_missing_gross(spark, data))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(film, revenue) for film, _, revenue in films if film not in train_revenues],
    )
    assert all(0 < estimate < float("inf") for *_, estimate in rows)
    _, actual, estimated = zip(*[row for row in rows if row[1] is not None])
    assert (
        compute_relative_error(
            np.log(actual), np.log(estimated), np.log(list(train_revenues.values()))
        )
        <= 0.7
    )

    altered = overwrite_holdout_values(
        Catalogue.read(spark, data), MOVIES, "worldwide_gross_income", "$ 7"
    )
    assert_rows_equal(
        regression.predict_revenue(altered).drop("revenue"),
        [(film, pred) for film, _, pred in rows],
    )


def test_genre_suggestions_beat_baseline_without_leakage(spark, data):
    films = fetch_sql_rows(data, sql.FILM_GENRE_LISTS)
    train_genre_counts = Counter(
        genre
        for _, year, genres in films
        if is_training_year(year)
        for genre in genres or []
    )
    holdout = {
        film: genres
        for film, year, genres in films
        if not (is_training_year(year) and genres)
    }
    rows = collect_rows(queries.suggest_film_genres(spark, data))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(film, bool(genres)) for film, genres in holdout.items()],
    )
    assert {suggestion for *_, suggestion in rows} <= set(train_genre_counts)
    baseline_genre = train_genre_counts.most_common(1)[0][0]
    gains = [
        (pred in holdout[film]) - (baseline_genre in holdout[film])
        for film, has_genre, pred in rows
        if has_genre
    ]
    assert np.mean(gains) >= 0.2

    altered = overwrite_holdout_values(
        Catalogue.read(spark, data), GENRES, "genre", F.concat("genre", F.lit("!"))
    )
    assert_rows_equal(genre_suggestions.suggest_genres(altered), rows)


def test_director_segments_have_low_within_cluster_variance(spark, data):
    rows = collect_rows(queries.director_segments(spark, data))
    assert_rows_equal(
        [row[:4] for row in rows], fetch_sql_rows(data, sql.DIRECTOR_MEASURES)
    )
    features = np.array(
        [(np.log(films), rating, votes) for _, films, rating, votes, _ in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    inertia = sum(
        features[segments == segment].var(axis=0).sum() * np.sum(segments == segment)
        for segment in range(5)
    )
    assert inertia <= 0.45 * np.square(features).sum()


def test_performer_recommendations_beat_popularity_baseline(spark, data):
    pairs = fetch_sql_rows(data, sql.DIRECTOR_PERFORMER_PAIRS)
    train_pairs = {
        (director, performer) for director, performer, is_train in pairs if is_train
    }
    holdout_pairs = {
        (director, performer) for director, performer, is_train in pairs if not is_train
    }
    popularity = Counter(performer for _, performer in train_pairs)
    by_popularity = sorted(
        popularity, key=lambda performer: (-popularity[performer], performer)
    )

    rankings = defaultdict(dict)
    for director, rank, performer in collect_rows(
        queries.recommend_performers(spark, data)
    ):
        assert (
            performer in popularity
            and performer != director
            and (director, performer) not in train_pairs
        )
        rankings[director][performer] = rank
    assert rankings.keys() == {director for director, _ in train_pairs}
    assert all(
        sorted(ranks.values()) == list(range(1, 11)) for ranks in rankings.values()
    )

    def recommend_popular(director):
        return islice(
            (
                person
                for person in by_popularity
                if person != director and (director, person) not in train_pairs
            ),
            10,
        )

    hits = sum(
        (director, performer) in holdout_pairs
        for director in rankings
        for performer in rankings[director]
    )
    baseline = sum(
        (director, performer) in holdout_pairs
        for director in rankings
        for performer in recommend_popular(director)
    )
    assert hits >= 1.2 * baseline


def test_holdout_credits_do_not_affect_recommendations(spark, rough_data):
    catalogue = Catalogue.read(spark, rough_data)
    holdout_df = (
        catalogue.movies.filter("year >= 2020")
        .select(F.col("id").alias("movie_id"))
        .distinct()
    )

    def replace_holdout_credits(table):
        df = catalogue[table]
        if "name_id" not in df.columns:
            return df
        altered_df = df.join(holdout_df, "movie_id").withColumn(
            "name_id", F.concat(F.lit("p000000"), F.crc32("name_id") % 9)
        )
        return df.join(holdout_df, "movie_id", "left_anti").unionByName(altered_df)

    expected = collect_rows(recommended_performers(catalogue))
    assert expected and not holdout_df.isEmpty()
    assert_rows_equal(
        recommended_performers(Catalogue(replace_holdout_credits)), expected
    )


def test_models_handle_minimal_data(spark, tmp_path):
    def make_film_row(movie_id, year, revenue=None):
        return (movie_id, None, year, None, -1, None, revenue, None, None)

    tables = {
        "movies_staging": [
            make_film_row("m1", 1990, "$ 100"),
            make_film_row("m2", 1991),
            make_film_row("m3", 2021),
            make_film_row(None, 2021),
        ],
        "ratings_staging": [
            ("m1", Decimal(7), None, None),
            ("m2", Decimal(7), -1, None),
        ],
        "genres_staging": [("m1", "Noir"), ("m2", None)],
        "director_mapping_staging": [
            ("m1", "p1"),
            ("m2", "p2"),
            ("m3", "p5"),
            ("m1", None),
        ],
        "role_mapping_staging": [
            ("m1", "p2", None),
            ("m1", "p3", None),
            ("m2", "p4", None),
            ("m3", "p6", None),
        ],
    }
    data = write_tables(tmp_path, tables)
    assert_rows_equal(queries.predict_film_rating(spark, data), [("m3", None, 7.0)])
    estimates = {
        movie_id: estimate
        for movie_id, _, estimate in collect_rows(
            queries.estimate_missing_gross(spark, data)
        )
    }
    assert estimates == pytest.approx({"m2": 100, "m3": 100}, rel=1e-3)
    assert_rows_equal(
        queries.suggest_film_genres(spark, data),
        [("m2", False, "Noir"), ("m3", False, "Noir")],
    )
    assert_rows_equal(
        queries.director_segments(spark, data),
        [("p1", 1, 7.0, 0.0, 0), ("p2", 1, 7.0, 0.0, 0)],
    )
    assert_rows_equal(
        queries.recommend_performers(spark, data), [("p1", 1, "p4"), ("p2", 1, "p3")]
    )
