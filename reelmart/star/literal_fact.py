"""Ratings fact table at the literal grain: no deduplication, and one dimension row per genre link.

A genre with n links fans out to n squared rows before the director and cast joins multiply them: 60,000 films
produce about 13 billion rows. Because the links of a genre have consecutive keys, the table is run-length
encoded: each *run* represents a range of genre keys and a repeat count. The encoding is lossless and grows
linearly with the catalogue; `expand_runs` decodes it into individual rows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import skew_join
from reelmart.operators.numbering import ascending, explode_ranges, assign_number_ranges
from reelmart.operators.products import cross_product_by_key
from reelmart.session import bounded_task_count
from reelmart.sources.catalogue import Catalogue
from reelmart.star.dimensions import PERSON_ATTRIBUTES
from reelmart.star.fact import (
    DATE_KEY,
    DIRECTOR_KEY,
    FACT_COLUMNS,
    GENRE_KEY,
    MOVIE_KEY,
    ROLE_KEY,
    SOURCE_MOVIE,
    film_references,
)


def _at_least_one(column: str) -> Column:
    """Default a null count to 1, since an outer join emits one row when there is no match."""
    return F.coalesce(F.col(column), F.lit(1))


def _credits_with_match_counts(catalogue: Catalogue) -> tuple[DataFrame, DataFrame]:
    """Return directing and cast credits with `matches`, the number of matching dimension rows (null if none)."""
    versions = (
        catalogue.names.select(F.col("id").alias("name_id"), *PERSON_ATTRIBUTES)
        .distinct()
        .groupBy("name_id")
        .agg(F.count("*").alias("matches"))
    )
    categories = (
        catalogue.cast.select("name_id", "category")
        .distinct()
        .groupBy("name_id")
        .count()
    )
    roles = versions.join(categories, "name_id").select(
        "name_id", (F.col("matches") * F.col("count")).alias("matches")
    )
    return (
        skew_join(catalogue.directing, versions, "name_id", "left"),
        skew_join(catalogue.cast, roles, "name_id", "left"),
    )


def forecast_row_counts(catalogue: Catalogue) -> DataFrame:
    """Compute each rated film's literal-grain row count and fan-out factors without building the fact table."""
    genre_counts = catalogue.genres.groupBy("genre").agg(F.count("*").alias("matches"))
    directing, cast = _credits_with_match_counts(catalogue)
    factor_sources = {
        "film_factor": catalogue.movies.select(
            F.col("id").alias("movie_id"), F.lit(1).alias("matches")
        ),
        "genre_factor": skew_join(catalogue.genres, genre_counts, "genre", "left"),
        "director_factor": directing,
        "cast_factor": cast,
    }
    forecast = catalogue.ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_rows")
    )
    row_count = F.col("rating_rows")
    for name, source_df in factor_sources.items():
        factor_df = source_df.groupBy("movie_id").agg(
            F.sum(_at_least_one("matches")).alias(name)
        )
        forecast = forecast.join(factor_df, "movie_id", "left").withColumn(
            name, _at_least_one(name)
        )
        row_count *= F.col(name)
    return forecast.withColumn("literal_rows", row_count)


def _count_by_value(
    df: DataFrame, struct_name: str, *values: Column | str
) -> DataFrame:
    """Group by film and `values`, returning each group's values and repeat count (`copies`) as a struct."""
    copies = (
        F.sum(_at_least_one("matches")) if "matches" in df.columns else F.count("*")
    )
    counts = df.groupBy("movie_id", *values).agg(copies.alias("copies"))
    return counts.select("movie_id", F.struct(*counts.columns[1:]).alias(struct_name))


def _build_axes(catalogue: Catalogue) -> list[DataFrame]:
    """Build the per-film cross product inputs: ratings, genre key ranges, releases, directors and roles."""
    genre_keys = assign_number_ranges(
        catalogue.genres.groupBy("genre").count(),
        ascending("genre"),
        F.col("count"),
        "first_genre_id",
        "last_genre_id",
    )
    directing, cast = _credits_with_match_counts(catalogue)
    person_key = F.when(F.col("matches").isNotNull(), F.col("name_id"))
    films = catalogue.movies.withColumn("movie_id", F.col("id"))
    return [
        _count_by_value(
            catalogue.ratings, "ratings", F.col("avg_rating").alias("rating")
        ),
        _count_by_value(
            skew_join(catalogue.genres, genre_keys, "genre", "left"),
            "genres",
            "first_genre_id",
            "last_genre_id",
        ),
        _count_by_value(
            films,
            "releases",
            F.col("id").alias(MOVIE_KEY),
            F.col("date_published").alias(DATE_KEY),
        ),
        _count_by_value(directing, "directors", person_key.alias(DIRECTOR_KEY)),
        _count_by_value(cast, "roles", person_key.alias(ROLE_KEY)),
    ]


def fact_runs(catalogue: Catalogue) -> DataFrame:
    """Build the run-length encoded fact table, with gap-free rating IDs ordered by source film ID.

    A run represents rows `first_rating_id` to `last_rating_id`. Within it, each genre key from
    `first_genre_id` to `last_genre_id` repeats `copies` times in order, and all other columns are constant.
    """
    combined = cross_product_by_key(
        "movie_id",
        _build_axes(catalogue),
        sources=film_references(catalogue, "movie_id"),
    )

    axis_fields = combined.schema.fields[1:]
    value_cols = [
        f"{axis.name}.{field}"
        for axis in axis_fields
        for field in axis.dataType.names
        if field != "copies"
    ]
    copies = math.prod(_at_least_one(f"{axis.name}.copies") for axis in axis_fields)
    runs = combined.select(
        F.col("movie_id").alias(SOURCE_MOVIE), *value_cols, copies.alias("copies")
    )
    key_cols = runs.columns[:-1]
    run_length = F.col("copies") * F.coalesce(
        F.col("last_genre_id") - F.col("first_genre_id") + 1, F.lit(1)
    )
    bounds = ["first_rating_id", "last_rating_id"]
    num_tasks = bounded_task_count(runs.sparkSession, runs.count())
    return assign_number_ranges(
        runs, ascending(*key_cols), run_length, *bounds, num_tasks
    ).select(*runs.columns, *bounds)


def expand_runs(runs: DataFrame) -> DataFrame:
    """Explode runs into individual fact rows, with the same columns as the conformed-grain fact table."""
    exploded_df = explode_ranges(runs, "first_rating_id", "last_rating_id", "rating_id")
    genre_key = F.expr("first_genre_id + (rating_id - first_rating_id) div copies")
    return exploded_df.withColumn(GENRE_KEY, genre_key).select(FACT_COLUMNS)
