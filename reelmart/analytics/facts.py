"""Deduplicated film and person records from the catalogue.

There is no way to tell which of two conflicting rows is newer, so each column resolves to its maximum non-null value.
This is independent of row order, and partial aggregation reduces hot keys before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import release_year
from reelmart.functions.money import usd_amount
from reelmart.operators.joins import skew_join, union_all
from reelmart.sources.schemas import HIGHEST_RATING, LOWEST_RATING
from reelmart.star.dimensions import FILM_ATTRIBUTES, PERSON_ATTRIBUTES


def _deduplicate_by_key(
    df: DataFrame, key: str, key_alias: str, **values: Column
) -> DataFrame:
    max_exprs = [F.max(value).alias(name) for name, value in values.items()]
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(key_alias))
        .agg(*max_exprs)
    )


def valid_rating() -> Column:
    """Return `avg_rating` if it is between 1 and 10 inclusive, otherwise null."""
    return F.when(
        F.col("avg_rating").between(LOWEST_RATING, HIGHEST_RATING), F.col("avg_rating")
    )


def films(movies: DataFrame) -> DataFrame:
    """Return one row per `movie_id` with its attributes, `release_year` and `revenue` in USD."""
    attributes = {name: F.col(name) for name in FILM_ATTRIBUTES}
    revenue = usd_amount(F.col("worldwide_gross_income"))
    return _deduplicate_by_key(
        movies, "id", "movie_id", **attributes, revenue=revenue
    ).select("*", release_year())


def distinct_people(names: DataFrame) -> DataFrame:
    """Return one row per `name_id`."""
    return _deduplicate_by_key(
        names, "id", "name_id", **{name: F.col(name) for name in PERSON_ATTRIBUTES}
    )


def film_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row per `movie_id` with `total_votes` and `rating` (null for unrated films)."""
    return _deduplicate_by_key(
        ratings,
        "movie_id",
        "movie_id",
        rating=valid_rating(),
        total_votes=F.col("total_votes"),
    )


def rated_films(ratings: DataFrame) -> DataFrame:
    return film_ratings(ratings).filter(F.col("rating").isNotNull())


def film_genres(genres: DataFrame) -> DataFrame:
    return genres.filter(
        F.col("movie_id").isNotNull() & F.col("genre").isNotNull()
    ).distinct()


def join_genres(genres: DataFrame, films_df: DataFrame) -> DataFrame:
    """Join genres to a DataFrame with one row per film, returning one row per film and genre."""
    return skew_join(film_genres(genres), films_df, "movie_id")


def credits(*mappings: DataFrame) -> DataFrame:
    """Return distinct `(movie_id, name_id)` pairs from the credit tables, without checking referential integrity."""
    pairs = union_all(mapping.select("movie_id", "name_id") for mapping in mappings)
    return pairs.filter(
        F.col("movie_id").isNotNull() & F.col("name_id").isNotNull()
    ).distinct()
