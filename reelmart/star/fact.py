"""Ratings fact table: each rating fanned out across its film's genres, release dates, directors and cast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import skew_join, union_all
from reelmart.operators.products import (
    cross_product_by_key,
    numbered_cross_product_by_key,
)
from reelmart.sources.catalogue import Catalogue
from reelmart.sources.schemas import NAMES, STAGING_TABLES, TableSpec
from reelmart.storage.scratch import as_lookup_table, write_scratch

GENRE_KEY = "dim_genres_genre_id"
MOVIE_KEY = "dim_movies_movie_id"
DATE_KEY = "dim_date_date_id"
DIRECTOR_KEY = "dim_directors_director_id"
ROLE_KEY = "dim_roles_role_id"

# Maps each fact foreign key to the dimension table and column it references.
FOREIGN_KEYS = {
    GENRE_KEY: ("dim_genres", "genre_id"),
    MOVIE_KEY: ("dim_movies", "movie_id"),
    DATE_KEY: ("dim_date", "date_id"),
    DIRECTOR_KEY: ("dim_directors", "director_id"),
    ROLE_KEY: ("dim_roles", "role_id"),
}
FACT_COLUMNS = ["rating_id", "rating", *FOREIGN_KEYS]

# Film ID from the source rating row. Distinguishes ratings of unknown films, whose film foreign key is null.
SOURCE_MOVIE = "source_movie_id"
# Columns that uniquely identify a fact row, in the sort order used for row numbering.
FACT_IDENTITY = [SOURCE_MOVIE, "rating", *FOREIGN_KEYS]

# Maximum fraction of all films for which prefiltering the staging tables is worth the extra semi join.
FEW_FILMS_RATIO = 0.25


def film_references(catalogue: Catalogue, alias: str = SOURCE_MOVIE) -> DataFrame:
    """Return the film ID of every staging row that has one, for detecting hot keys without a lookup."""
    film_tables = [table for table in STAGING_TABLES if table != NAMES]
    return union_all(
        catalogue[table].select(F.col(table.key[0]).alias(alias))
        for table in film_tables
    )


def _unknown_people(catalogue: Catalogue) -> DataFrame:
    """Return credited `name_id` values missing from the names table. Shuffles only IDs, not full credit rows."""
    credited_ids = [
        credits_df.select("name_id", F.lit(True))
        for credits_df in (catalogue.directing, catalogue.cast)
    ]
    id_dfs = [*credited_ids, catalogue.names.select("id", F.lit(False))]
    people = union_all(df.toDF("name_id", "unknown") for df in id_dfs)
    unknown_ids = (
        people.groupBy("name_id")
        .agg(F.bool_and("unknown").alias("unknown"))
        .filter("unknown")
    )
    return as_lookup_table(
        unknown_ids.sparkSession, write_scratch(unknown_ids, "unknown_people")
    )


def _build_axes(catalogue: Catalogue, dim_genres: DataFrame) -> list[DataFrame]:
    """Build one DataFrame of per-film values for each fact column. Keys with no dimension match are null.

    Dates and people use natural keys, so their dimensions need not be read: a credited person
    is in the dimension if and only if they are in the names table.
    """
    unknown_ids = _unknown_people(catalogue)
    known_id = F.when(F.col("unknown").isNull(), F.col("name_id"))
    axes = {
        "rating": catalogue.ratings.select("movie_id", "avg_rating"),
        GENRE_KEY: skew_join(catalogue.genres, dim_genres, "genre", "left").select(
            "movie_id", "genre_id"
        ),
        MOVIE_KEY: catalogue.movies.select("id", "id"),
        DATE_KEY: catalogue.movies.select("id", "date_published"),
        DIRECTOR_KEY: skew_join(
            catalogue.directing, unknown_ids, "name_id", "left"
        ).select("movie_id", known_id),
        ROLE_KEY: skew_join(catalogue.cast, unknown_ids, "name_id", "left").select(
            "movie_id", known_id
        ),
    }
    return [df.toDF(SOURCE_MOVIE, name) for name, df in axes.items()]


def fact_rows(catalogue: Catalogue, dim_genres: DataFrame) -> DataFrame:
    """Return the distinct fact rows without `rating_id`. Films with no rating row are excluded."""
    return cross_product_by_key(
        SOURCE_MOVIE,
        _build_axes(catalogue, dim_genres),
        sources=film_references(catalogue),
    )


def fact_rows_for_films(
    film_ids: DataFrame, catalogue: Catalogue, dim_genres: DataFrame
) -> DataFrame:
    """Return the `fact_rows` for `film_ids`, a materialized table of distinct IDs.

    The IDs are added as an axis of the cross product, so they share its single shuffle.
    """

    def filter_by_film(table: TableSpec) -> DataFrame:
        df, join_key = catalogue[table], table.key[0]
        return (
            df
            if table == NAMES
            else skew_join(df, film_ids.toDF(join_key), join_key, "left_semi")
        )

    should_prefilter = film_ids.count() <= FEW_FILMS_RATIO * catalogue.movies.count()
    filter_axis = film_ids.toDF(SOURCE_MOVIE).withColumn("_wanted", F.lit(True))
    axes = [
        filter_axis,
        *_build_axes(
            Catalogue(filter_by_film) if should_prefilter else catalogue, dim_genres
        ),
    ]
    # Wrap the rating in a struct to distinguish a null rating from a missing rating row.
    axes[1] = axes[1].withColumn("rating", F.struct("rating"))
    fact = cross_product_by_key(
        SOURCE_MOVIE, axes, sources=film_references(catalogue)
    ).filter(F.col("rating").isNotNull())
    return fact.withColumn("rating", F.col("rating.rating")).select(FACT_IDENTITY)


def ratings_fact(
    catalogue: Catalogue, dim_genres: DataFrame, with_source: bool = False
) -> DataFrame:
    """Build the fact table with a gap-free `rating_id`. Set `with_source` if the table will be refreshed later."""
    axes = _build_axes(catalogue, dim_genres)
    fact = numbered_cross_product_by_key(
        SOURCE_MOVIE, axes, "rating_id", sources=film_references(catalogue)
    )
    return fact.select(*FACT_COLUMNS, *([SOURCE_MOVIE] if with_source else []))
