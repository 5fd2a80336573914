"""Ad hoc extracts from a folder of staging tables: the rows behind each chart and each star schema build step.

They are used to trace an unexpected number back to its source, so unless stated otherwise they keep the
duplicate and conflicting rows found in staging.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelmart.functions.measures import calendar_parts
from reelmart.functions.money import is_usd, usd_amount, strip_dollar_formatting
from reelmart.functions.parsing import parse_as
from reelmart.operators.joins import distinct_keys, skew_join
from reelmart.operators.numbering import (
    ascending,
    number_rows_with_duplicates,
    number_rows,
)
from reelmart.sources.catalogue import Catalogue, Deliveries
from reelmart.star import dimensions, reports
from reelmart.star.fact import DIRECTOR_KEY, fact_rows


def _takings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalogue.read(spark, data_dir).movies.select(
        "id", F.col("worldwide_gross_income").alias("takings")
    )


def dollar_prefixed_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross income values that start with a dollar sign."""
    return _takings(spark, data_dir).filter(F.col("takings").like("$%"))


def stated_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross income values in any currency, excluding those that are null or contain the string NULL."""
    return _takings(spark, data_dir).filter(~F.col("takings").like("%NULL%"))


def stated_dollar_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD gross income values that the revenue report tries to parse."""
    return _takings(spark, data_dir).filter(is_usd(F.col("takings")))


def bare_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gross income string with the dollar sign and spaces stripped."""
    return _takings(spark, data_dir).withColumn(
        "bare", strip_dollar_formatting(F.col("takings"))
    )


def takings_as_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each `bare_takings` value as a 64-bit integer, or null if it is invalid."""
    return bare_takings(spark, data_dir).withColumn(
        "number", parse_as(F.col("bare"), LongType())
    )


def takings_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD revenue of each film row."""
    return _takings(spark, data_dir).withColumn("revenue", usd_amount(F.col("takings")))


def highest_dollar_takings(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ids of the top `k` film rows by USD revenue."""
    return reports.top_k(takings_in_dollars(spark, data_dir), "id", "revenue", k)


def timed_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films with a non-null duration."""
    return (
        Catalogue.read(spark, data_dir)
        .movies.filter(F.col("duration").isNotNull())
        .select("id", "title", "duration")
    )


def films_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per country. The country chart shows only the top rows of this result."""
    return reports.country_counts(
        dimensions.movie_dimension(Catalogue.read(spark, data_dir).movies)
    )


def studio_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct production companies with consecutive surrogate keys."""
    studios = distinct_keys(
        Catalogue.read(spark, data_dir).movies, "production_company"
    )
    return number_rows(studios, ascending("production_company"), "studio_id")


def _releases_per(spark: SparkSession, data_dir: str, date_part: str) -> DataFrame:
    date_parts = Catalogue.read(spark, data_dir).movies.select(
        calendar_parts("date_published")
    )
    return date_parts.groupBy(date_part).agg(F.count("*").alias("release_count"))


def releases_per_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count film rows per day of the month. A spike on day 1 indicates placeholder dates."""
    return _releases_per(spark, data_dir, "day")


def releases_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count film rows per month of the year."""
    return _releases_per(spark, data_dir, "month")


def releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count film rows per year of their release date."""
    return _releases_per(spark, data_dir, "year")


def film_change_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered film change with the date key of its change timestamp."""
    changed_on = F.col("changed_at").cast("date").alias("date_id")
    return Deliveries.read(spark, data_dir).movies.select("update_id", "id", changed_on)


def commonest_genres(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` genres by link count, which cause the most fan-out in the literal-grain fact table."""
    counts = (
        Catalogue.read(spark, data_dir)
        .genres.groupBy("genre")
        .agg(F.count("*").alias("link_count"))
    )
    return reports.top_k(counts, "genre", "link_count", k)


def keyed_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre link with the genre's surrogate key as used in the fact table."""
    links = Catalogue.read(spark, data_dir).genres
    return skew_join(links, dimensions.genre_lookup(links), "genre", "left").select(
        "movie_id", "genre", "genre_id"
    )


def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's id, name and birth year."""
    birth_year = F.year("date_of_birth").cast("long").alias("birth_year")
    return Catalogue.read(spark, data_dir).names.select(
        F.col("id").alias("name_id"), "name", birth_year
    )


def people_who_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows used to build the director dimension."""
    catalogue = Catalogue.read(spark, data_dir)
    return skew_join(
        catalogue.names,
        distinct_keys(catalogue.directing, "name_id", "id"),
        "id",
        "left_semi",
    )


def films_per_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct films credited to each director id, including unrated films."""
    directing = Catalogue.read(spark, data_dir).directing
    return directing.groupBy("name_id").agg(
        F.count_distinct("movie_id").alias("movie_count")
    )


def tallest_performers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` tallest performers, deduplicated across categories."""
    catalogue = Catalogue.read(spark, data_dir)
    heights = (
        dimensions.role_dimension(catalogue.names, catalogue.cast)
        .select("actor_name", "height")
        .distinct()
    )
    return reports.top_k(heights, "actor_name", "height", k)


def distinct_cast_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cast credits with exact duplicates removed."""
    return Catalogue.read(spark, data_dir).cast.distinct()


def numbered_cast_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the cast credits, so that even exact duplicates can be distinguished."""
    return number_rows_with_duplicates(
        Catalogue.read(spark, data_dir).cast, "credit_id"
    )


def named_cast_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cast credits that match a staged person, once per distinct name of that person."""
    catalogue = Catalogue.read(spark, data_dir)
    names = catalogue.names.select(F.col("id").alias("name_id"), "name").distinct()
    return skew_join(catalogue.cast, names, "name_id").select(
        "movie_id", "name_id", "category", "name"
    )


def most_voted_ratings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` rating rows by vote count."""
    return reports.top_k(
        Catalogue.read(spark, data_dir).ratings, "movie_id", "total_votes", k
    )


def _ratings_with(
    catalogue: Catalogue, df: DataFrame, join_key: str, value_column: str
) -> DataFrame:
    values = df.select(F.col(join_key).alias("movie_id"), value_column).distinct()
    return (
        catalogue.ratings.select("movie_id", "avg_rating")
        .distinct()
        .join(values, "movie_id", "left")
    )


def ratings_with_film_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its film key in the fact table, which is null for an unknown film."""
    catalogue = Catalogue.read(spark, data_dir)
    film_keys = distinct_keys(catalogue.movies, "id", "film_key")
    return skew_join(
        catalogue.ratings, film_keys, F.col("movie_id") == F.col("film_key"), "left"
    )


def ratings_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct rating once per genre of its film, or once with a null genre if it has none."""
    catalogue = Catalogue.read(spark, data_dir)
    return _ratings_with(catalogue, catalogue.genres, "movie_id", "genre")


def ratings_on_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct rating to the date dimension on each release date of its film."""
    catalogue = Catalogue.read(spark, data_dir)
    ratings = _ratings_with(
        catalogue,
        catalogue.movies.withColumnRenamed("date_published", "date_id"),
        "id",
        "date_id",
    )
    joined = ratings.join(
        dimensions.date_dimension(catalogue.movies), "date_id", "left"
    )
    return joined.select(*ratings.columns, "day", "month", "year")


def traced_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows before surrogate keys are assigned, each with the source film id from its rating."""
    catalogue = Catalogue.read(spark, data_dir)
    return fact_rows(catalogue, dimensions.genre_lookup(catalogue.genres))


def fact_rows_by_director_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `traced_fact_rows` that the chart of prolific directors counts, under the name that it counts them for."""
    catalogue = Catalogue.read(spark, data_dir)
    names = (
        dimensions.director_dimension(catalogue.names, catalogue.directing)
        .select("director_id", "name")
        .distinct()
    )
    joined = skew_join(
        traced_fact_rows(spark, data_dir),
        names,
        F.col(DIRECTOR_KEY) == F.col("director_id"),
    )
    return joined.drop("director_id")
