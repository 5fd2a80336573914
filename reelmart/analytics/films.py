"""Film analytics by release date, country, language, studio and runtime."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.functions.measures import calendar_parts, safe_divide
from reelmart.functions.parsing import parse_comma_list
from reelmart.operators.joins import skew_join
from reelmart.operators.numbering import top_per_group
from reelmart.sources.catalogue import Catalogue
from reelmart.sources.schemas import NULL_TOKENS

LONG_FILM_MINUTES = 200


def _collect_sorted_string(column: str) -> Column:
    return F.array_join(F.sort_array(F.collect_list(column)), "|")


def build_film_overview(catalogue: Catalogue) -> DataFrame:
    """Build one denormalized row per film. Each link table is aggregated by film before the join to avoid fan-out."""
    directors = skew_join(
        facts.credits(catalogue.directing),
        facts.distinct_people(catalogue.names),
        "name_id",
    )
    film_aggregates = [
        facts.film_ratings(catalogue.ratings),
        facts.film_genres(catalogue.genres)
        .groupBy("movie_id")
        .agg(_collect_sorted_string("genre").alias("genres")),
        directors.groupBy("movie_id").agg(
            _collect_sorted_string("name").alias("directors")
        ),
        facts.credits(catalogue.cast).groupBy("movie_id").count(),
    ]
    films = facts.films(catalogue.movies)
    for aggregate in film_aggregates:
        films = films.join(aggregate, "movie_id", "left")
    cast_size = F.zeroifnull("count").alias("cast_size")
    return films.select(
        "movie_id",
        "title",
        "date_published",
        "rating",
        "genres",
        "directors",
        cast_size,
    )


def build_calendar_rollup(catalogue: Catalogue) -> DataFrame:
    """Roll up release counts and mean ratings by day, month, year and overall from pre-aggregated daily totals."""
    released = facts.films(catalogue.movies).filter(F.col("date_published").isNotNull())
    daily_totals = (
        released.join(facts.film_ratings(catalogue.ratings), "movie_id", "left")
        .groupBy("date_published")
        .agg(
            F.count("*").alias("films"),
            F.count("rating").alias("rated"),
            F.sum("rating").alias("points"),
        )
    )
    return (
        daily_totals.select("*", *calendar_parts("date_published", prefix="release_"))
        .rollup("release_year", "release_month", "release_day")
        .agg(
            F.sum("films").alias("film_count"),
            F.sum("rated").alias("rated_count"),
            safe_divide(F.sum("points"), F.sum("rated")).alias("mean_rating"),
        )
    )


def count_films_by_country_and_language(movies: DataFrame) -> DataFrame:
    """Count films per country and per language. `shared_credit` splits each film equally across its listed values."""
    unpivoted = facts.films(movies).unpivot(
        [], ["country", "languages"], "list_name", "text"
    )
    parsed = unpivoted.withColumn(
        "entries", parse_comma_list(F.col("text"), ignore=NULL_TOKENS)
    )
    return (
        parsed.select(
            "list_name",
            F.size("entries").alias("listed"),
            F.explode("entries").alias("entry"),
        )
        .groupBy("list_name", "entry")
        .agg(
            F.count("*").alias("film_count"),
            F.count_if(F.col("listed") == 1).alias("sole_count"),
            F.sum(1 / F.col("listed")).alias("shared_credit"),
        )
    )


def rank_studios_by_revenue(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` production companies per year by USD revenue, with their market share for that year."""
    films_with_revenue = facts.films(movies).dropna(subset=["revenue", "release_year"])
    studio_totals = (
        films_with_revenue.filter(~F.col("production_company").isin(*NULL_TOKENS))
        .groupBy("release_year", "production_company")
        .agg(
            F.count("*").alias("film_count"),
            F.sum(F.col("revenue").cast("decimal(28,0)")).alias("total_revenue"),
        )
    )
    yearly_totals = studio_totals.groupBy("release_year").agg(
        F.sum("total_revenue").cast("double").alias("market")
    )
    top_studios = top_per_group(
        studio_totals,
        ["release_year"],
        [F.desc("total_revenue"), "production_company"],
        k,
    )
    return top_studios.join(yearly_totals, "release_year").select(
        "release_year",
        "place",
        "production_company",
        "film_count",
        "total_revenue",
        safe_divide("total_revenue", "market").alias("market_share"),
    )


def summarize_runtimes_by_year(movies: DataFrame) -> DataFrame:
    """Compute runtime statistics per year. Exact percentiles use a duration histogram instead of individual rows."""
    valid_films = facts.films(movies).filter(
        F.col("release_year").isNotNull() & (F.col("duration") > 0)
    )
    histogram = valid_films.groupBy("release_year", "duration").agg(
        F.count("*").alias("films")
    )
    frequency = F.col("films")
    percentiles = F.percentile("duration", [0.5, 0.9], frequency)
    return histogram.groupBy("release_year").agg(
        F.sum(frequency).alias("film_count"),
        safe_divide(
            F.sum(F.col("duration").cast("double") * frequency), F.sum(frequency)
        ).alias("mean_duration"),
        percentiles[0].alias("median_duration"),
        percentiles[1].alias("p90_duration"),
        F.max("duration").alias("max_duration"),
        F.sum(
            F.when(F.col("duration") > LONG_FILM_MINUTES, frequency).otherwise(0)
        ).alias("long_films"),
    )
