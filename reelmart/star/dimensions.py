"""Build the five dimensions.

Exact duplicates are removed, but conflicting rows with the same id are all kept because none is known to be newer.
"""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import calendar_parts
from reelmart.operators.grouping import drop_duplicates_by_hash
from reelmart.operators.joins import distinct_keys, skew_join
from reelmart.operators.numbering import (
    ascending,
    number_rows_with_duplicates,
    number_rows,
)
from reelmart.sources.schemas import MOVIES
from reelmart.storage.scratch import materialize

FILM_ATTRIBUTES = MOVIES.columns[1:]
PERSON_ATTRIBUTES = ["name", "date_of_birth", "height"]


class Grain(str, Enum):
    """The grain of the genre dimension, which also determines the size of the fact table."""

    CONFORMED = "conformed"
    """One row per genre. The fact has one row per distinct combination of a rating and its keys."""

    LITERAL = "literal"
    """One row per genre link. Each film then joins to every link of its genres, so the fact grows quadratically."""


def _film_rows(movies: DataFrame) -> DataFrame:
    return movies.select(F.col("id").alias("movie_id"), *FILM_ATTRIBUTES)


def movie_dimension(movies: DataFrame) -> DataFrame:
    """Return the distinct film rows. List and currency columns remain strings."""
    return _film_rows(movies).distinct()


def movie_dimension_of_stored(movies: DataFrame) -> DataFrame:
    """Build `movie_dimension` from a stored table, scanning it three times so that only duplicates are shuffled."""
    return drop_duplicates_by_hash(_film_rows(movies))


def director_dimension(names: DataFrame, directing: DataFrame) -> DataFrame:
    """Return every distinct version of each person with a directing credit."""
    directors = names.join(distinct_keys(directing, "name_id", "id"), "id", "left_semi")
    return directors.select(
        F.col("id").alias("director_id"), *PERSON_ATTRIBUTES
    ).distinct()


def genre_dimension(genres: DataFrame, grain: Grain = Grain.CONFORMED) -> DataFrame:
    """Assign surrogate keys to genres in alphabetical order, starting at 1 with nulls last."""
    if grain == Grain.LITERAL:
        return number_rows_with_duplicates(genres.select("genre"), "genre_id")
    return number_rows(
        genres.select("genre").distinct(), ascending("genre"), "genre_id"
    )


def genre_lookup(genres: DataFrame) -> DataFrame:
    """Materialize the genre dimension as a scratch table, so Spark knows its size and can broadcast it if small."""
    return materialize(genre_dimension(genres), "dim_genres")


def role_dimension(names: DataFrame, cast: DataFrame) -> DataFrame:
    """Return every version of each performer, once per category. `role_id` is the person's id, so it is not unique."""
    roles = cast.select(
        F.col("name_id").alias("role_id"), F.col("category").alias("role_name")
    ).distinct()
    people = names.select(
        F.col("id").alias("role_id"),
        F.col("name").alias("actor_name"),
        "date_of_birth",
        "height",
    )
    return skew_join(roles, people.distinct(), "role_id")


def date_dimension(movies: DataFrame) -> DataFrame:
    """Return the distinct release dates with their calendar parts. Gaps are not filled."""
    return distinct_keys(movies, "date_published", "date_id").select(
        "date_id", *calendar_parts("date_id")
    )
