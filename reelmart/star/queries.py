"""Build a single star schema table or report directly from a directory of staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import usd_amount
from reelmart.operators.joins import distinct_keys, skew_join
from reelmart.sources.catalogue import Catalogue, Deliveries
from reelmart.star import changes, dimensions, literal_fact, reports
from reelmart.star.dimensions import Grain
from reelmart.star.fact import DIRECTOR_KEY, MOVIE_KEY, ratings_fact
from reelmart.storage.warehouse import Warehouse


def dim_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the film dimension."""
    movies = Catalogue.read(spark, data_dir).movies
    return Warehouse.temporary(spark).save(
        "dim_movies", dimensions.movie_dimension(movies)
    )


def dim_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the dimension of people with a directing credit."""
    catalogue = Catalogue.read(spark, data_dir)
    directors = dimensions.director_dimension(catalogue.names, catalogue.directing)
    return Warehouse.temporary(spark).save("dim_directors", directors)


def dim_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the genre dimension, with one surrogate key per genre."""
    genres = Catalogue.read(spark, data_dir).genres
    return Warehouse.temporary(spark).save(
        "dim_genres", dimensions.genre_dimension(genres)
    )


def dim_genres_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the genre dimension at the literal grain, with one surrogate key per genre link."""
    genres = Catalogue.read(spark, data_dir).genres
    return Warehouse.temporary(spark).save(
        "dim_genres", dimensions.genre_dimension(genres, Grain.LITERAL)
    )


def dim_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the dimension of performers and their role categories."""
    catalogue = Catalogue.read(spark, data_dir)
    return Warehouse.temporary(spark).save(
        "dim_roles", dimensions.role_dimension(catalogue.names, catalogue.cast)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the release date dimension."""
    movies = Catalogue.read(spark, data_dir).movies
    return Warehouse.temporary(spark).save(
        "dim_date", dimensions.date_dimension(movies)
    )


def fact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the ratings fact table."""
    catalogue = Catalogue.read(spark, data_dir)
    fact = ratings_fact(catalogue, dimensions.genre_lookup(catalogue.genres))
    return Warehouse.temporary(spark).save("fact_ratings", fact)


def fact_ratings_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the run-length encoded literal-grain fact table. Decode it with `literal_fact.expand_runs`."""
    runs = literal_fact.fact_runs(Catalogue.read(spark, data_dir))
    return Warehouse.temporary(spark).save("fact_ratings_runs", runs)


def fact_fanout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of rows each film would have in the literal-grain fact table."""
    return literal_fact.forecast_row_counts(Catalogue.read(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Report the countries with the most films."""
    return reports.countries_by_films(
        dimensions.movie_dimension(Catalogue.read(spark, data_dir).movies), k
    )


def longest_movies(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` films by duration."""
    movies = reports.top_k_candidates(
        Catalogue.read(spark, data_dir).movies, F.col("duration"), k
    )
    return reports.films_by_duration(dimensions.movie_dimension(movies), k)


def top_usd_revenue(
    spark: SparkSession, data_dir: str, k: int = 10, strict: bool = False
) -> DataFrame:
    """Report the films with the highest takings in dollars; if `strict`, fail on an unreadable dollar amount."""
    revenue = usd_amount(F.col("worldwide_gross_income"), strict)
    movies = reports.top_k_candidates(
        Catalogue.read(spark, data_dir).movies, revenue, k
    )
    return reports.films_by_revenue(dimensions.movie_dimension(movies), k)


def tallest_directors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` directors by height."""
    catalogue = Catalogue.read(spark, data_dir)
    return reports.directors_by_height(
        dimensions.director_dimension(catalogue.names, catalogue.directing), k
    )


def most_prolific_directors(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top `k` director names by number of rated films.

    Genres and cast do not affect the distinct film count, so only the fact table's film and director keys are derived.
    """
    catalogue = Catalogue.read(spark, data_dir)
    movie_keys = distinct_keys(catalogue.movies, "id", "movie_id").withColumn(
        MOVIE_KEY, F.col("movie_id")
    )
    rated_movies = distinct_keys(catalogue.ratings, "movie_id").join(
        movie_keys, "movie_id", "left"
    )
    fact_keys = skew_join(
        catalogue.directing.withColumnRenamed("name_id", DIRECTOR_KEY),
        rated_movies,
        "movie_id",
    )
    directors = catalogue.names.join(
        distinct_keys(catalogue.directing, "name_id", "id"), "id", "left_semi"
    )
    return reports.directors_by_films(
        directors.withColumnRenamed("id", "director_id"), fact_keys, k
    )


def ignored_film_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming updates that the insert-only film dimension discards."""
    return changes.discarded_film_changes(
        Catalogue.read(spark, data_dir).movies, Deliveries.read(spark, data_dir).movies
    )
