"""Run individual data quality checks on a directory of staging tables or its archived CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.quality import checks, repairs, rules
from reelmart.sources.catalogue import Catalogue, Deliveries, read_table
from reelmart.sources.schemas import (
    CAST,
    HIGHEST_RATING,
    LOWEST_RATING,
    MOVIES,
    STAGING_TABLES,
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate and null primary keys, distinguishing exact duplicates from conflicting rows."""
    return checks.primary_key_violations(Catalogue.read(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned movie and person keys in the ratings and bridge tables."""
    return checks.foreign_key_violations(Catalogue.read(spark, data_dir))


def check_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploaded CSV fields that violate a type, length or not-null constraint."""
    return checks.archived_field_violations(read_table(spark, data_dir, "csv_lines"))


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ratings outside the range 1 to 10."""
    return checks.ratings_out_of_range(Catalogue.read(spark, data_dir).ratings)


def check_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the movies whose stated year does not match their release date."""
    return checks.release_year_conflicts(Catalogue.read(spark, data_dir).movies)


def staging_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the catalogue's violations of each declared key and range rule."""
    return checks.quality_summary(Catalogue.read(spark, data_dir))


def usd_gross_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie's gross income as USD, or give the reason the revenue report cannot use it."""
    return checks.parse_gross_income(Catalogue.read(spark, data_dir).movies)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column: nulls, distinct values, unconverted null tokens and maximum string length."""
    catalogue = Catalogue.read(spark, data_dir)
    return rules.profile_columns(
        {table.name: catalogue[table] for table in STAGING_TABLES}
    )


def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely movie or person matches for orphaned foreign keys."""
    return repairs.suggest_key_repairs(Catalogue.read(spark, data_dir))


def label_spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the canonical spelling for variants of a genre or credit category."""
    return repairs.suggest_spelling_repairs(Catalogue.read(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and redelivered changes to show how long a day's data takes to stabilize."""
    return checks.count_delivery_delays(Deliveries.read(spark, data_dir))


def repeated_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate movie ids."""
    return rules.key_violations(Catalogue.read(spark, data_dir).movies, MOVIES.key)


def incomplete_cast_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cast credits with a missing movie, person or category."""
    return rules.missing_values(Catalogue.read(spark, data_dir).cast, CAST.key)


def unknown_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated movies that are missing from the movies table and so get a null movie key in the fact table."""
    catalogue = Catalogue.read(spark, data_dir)
    return rules.find_orphan_keys(catalogue.ratings, "movie_id", catalogue.movies, "id")


def median_ratings_off_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ratings whose median is outside the range 1 to 10."""
    return rules.out_of_range(
        Catalogue.read(spark, data_dir).ratings,
        "median_rating",
        LOWEST_RATING,
        HIGHEST_RATING,
    )


def csv_field_problem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid CSV fields by file, column and problem to show which constraints are violated most often."""
    violations_df = check_csv_fields(spark, data_dir)
    return violations_df.groupBy("file_name", "column_name", "problem").agg(
        F.count("*").alias("field_count")
    )
