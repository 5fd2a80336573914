"""The five dashboard reports. Each returns a label and a metric, sorted by metric descending, then by label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.money import is_usd, usd_amount
from reelmart.operators.products import spread_join
from reelmart.star.fact import DIRECTOR_KEY, MOVIE_KEY


def top_k(df: DataFrame, label_col: str, metric_col: str, k: int) -> DataFrame:
    """Return the top `k` rows by non-null metric. Each task keeps a local top `k`, avoiding a global sort."""
    non_null_df = df.select(label_col, metric_col).filter(F.col(metric_col).isNotNull())
    return non_null_df.orderBy(F.desc(metric_col), F.asc_nulls_last(label_col)).limit(k)


def country_counts(dim_movies: DataFrame) -> DataFrame:
    """Count films per raw `country` value, so `USA, UK` and null each form their own group."""
    return dim_movies.groupBy("country").agg(F.count("*").alias("movie_count"))


def countries_by_films(dim_movies: DataFrame, k: int = 5) -> DataFrame:
    """The countries with the most films."""
    return top_k(country_counts(dim_movies), "country", "movie_count", k)


def films_by_duration(dim_movies: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` films by duration."""
    return top_k(dim_movies, "title", "duration", k)


def films_by_revenue(
    dim_movies: DataFrame, k: int = 10, strict: bool = False
) -> DataFrame:
    """Return the top `k` films by USD revenue. Unparseable amounts are dropped, or fail the report if `strict`."""
    gross_income = F.col("worldwide_gross_income")
    usd_movies = dim_movies.filter(is_usd(gross_income)).withColumn(
        "revenue", usd_amount(gross_income, strict)
    )
    return top_k(usd_movies, "title", "revenue", k)


def directors_by_height(dim_directors: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` directors by height, deduplicated on name and height."""
    return top_k(dim_directors.select("name", "height").distinct(), "name", "height", k)


def directors_by_films(
    dim_directors: DataFrame, fact: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` directors by distinct film count in the fact table. Directors sharing a name are grouped."""
    director_films = fact.select(
        F.col(DIRECTOR_KEY).alias("director_id"), MOVIE_KEY
    ).distinct()
    joined_df = spread_join(
        director_films,
        dim_directors.select("director_id", "name").distinct(),
        "director_id",
    )
    counts = joined_df.groupBy("name").agg(
        F.count_distinct(MOVIE_KEY).alias("movie_count")
    )
    return top_k(counts, "name", "movie_count", k)


def top_k_candidates(df: DataFrame, metric: Column, k: int) -> DataFrame:
    """Filter to rows with one of the `k` highest distinct metric values, which covers the top `k` despite duplicates.

    This lets a report run on staging data without first shuffling every wide row to deduplicate it.
    """
    top_values = (
        df.select(metric.alias("amount"))
        .distinct()
        .orderBy(F.desc_nulls_last("amount"))
        .take(k)
    )
    threshold = min(
        (row.amount for row in top_values if row.amount is not None), default=None
    )
    return df.filter(metric >= F.lit(threshold))
