"""Director and performer analytics. People are keyed by id, so those with the same name are not merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.functions.measures import exact_mean, safe_divide
from reelmart.functions.parsing import parse_comma_list
from reelmart.operators.joins import flag_matches, skew_join
from reelmart.operators.numbering import top_per_group, with_running_aggregates
from reelmart.sources.catalogue import Catalogue


def _join_dates_and_ratings(catalogue: Catalogue, how: str) -> DataFrame:
    dates = facts.films(catalogue.movies).select("movie_id", "date_published").dropna()
    return dates.join(
        facts.film_ratings(catalogue.ratings).select("movie_id", "rating"),
        "movie_id",
        how,
    )


def build_director_scorecards(catalogue: Catalogue) -> DataFrame:
    """Return each director's film count, mean rating and highest-rated film."""
    credits = skew_join(
        facts.credits(catalogue.directing),
        facts.film_ratings(catalogue.ratings),
        "movie_id",
        "left",
    )
    rating_sort_key = F.when(
        F.col("rating").isNotNull(), F.struct(-F.col("rating"), "movie_id")
    )
    director_stats = credits.groupBy("name_id").agg(
        F.count("*").alias("film_count"),
        F.count("rating").alias("rated_count"),
        exact_mean("rating").alias("mean_rating"),
        F.max("rating").alias("best_rating"),
        F.min(rating_sort_key)["movie_id"].alias("best_movie_id"),
    )
    with_names = director_stats.join(
        facts.distinct_people(catalogue.names), "name_id", "left"
    )
    return with_names.select(
        F.col("name_id").alias("director_id"), "name", *director_stats.columns[1:]
    )


def summarize_directors_by_rating(catalogue: Catalogue) -> DataFrame:
    """Compute directors' mean film count, height and debut age, grouped by the floor of their mean rating."""
    credits = skew_join(
        facts.credits(catalogue.directing),
        _join_dates_and_ratings(catalogue, "full"),
        "movie_id",
        "left",
    )
    director_stats = credits.groupBy("name_id").agg(
        F.expr("sum(rating) div nullif(count(rating), 0)").alias("rating_band"),
        F.count("*").alias("films"),
        F.min("date_published").alias("debut"),
    )
    return (
        director_stats.filter(F.col("rating_band").isNotNull())
        .join(facts.distinct_people(catalogue.names), "name_id", "left")
        .groupBy("rating_band")
        .agg(
            F.count("*").alias("director_count"),
            F.avg("films").alias("mean_films"),
            F.avg("height").alias("mean_height"),
            F.avg(F.year("debut") - F.year("date_of_birth")).alias("mean_debut_age"),
        )
    )


def build_career_timelines(catalogue: Catalogue) -> DataFrame:
    """Number each director's films by release date, with days since the previous film and prior films' mean rating."""
    credits = skew_join(
        facts.credits(catalogue.directing),
        _join_dates_and_ratings(catalogue, "left"),
        "movie_id",
    )
    running_stats = with_running_aggregates(
        credits,
        "name_id",
        ["date_published", "movie_id"],
        sums={
            "films": F.lit(1),
            "rated": F.col("rating").isNotNull().cast("int"),
            "points": F.col("rating"),
        },
        maxima={"previous_date": F.col("date_published")},
    )
    return running_stats.select(
        F.col("name_id").alias("director_id"),
        "movie_id",
        (F.col("films") + 1).alias("film_no"),
        "date_published",
        F.datediff("date_published", "previous_date")
        .cast("long")
        .alias("days_since_previous"),
        "rating",
        safe_divide("points", "rated").alias("earlier_mean_rating"),
    )


def find_directors_with_same_name(catalogue: Catalogue) -> DataFrame:
    """Find distinct directors that grouping by name would merge, with the film count for each id."""
    film_counts = catalogue.directing.groupBy(F.col("name_id").alias("id")).agg(
        F.count_distinct("movie_id").alias("film_count")
    )
    directors = skew_join(
        catalogue.names.select("id", "name").distinct(), film_counts, "id"
    )
    duplicate_names = (
        directors.groupBy("name")
        .agg(F.count("*").alias("namesake_count"))
        .filter(F.col("namesake_count") > 1)
    )
    return skew_join(directors, duplicate_names, "name").select(
        "name", F.col("id").alias("director_id"), "namesake_count", "film_count"
    )


def rank_performers_by_role(catalogue: Catalogue, k: int = 10) -> DataFrame:
    """Return the top `k` performers per credit category by rated film count, excluding ids missing from `names`."""
    rated_credits = skew_join(
        catalogue.cast.dropna().distinct(),
        facts.rated_films(catalogue.ratings),
        "movie_id",
    )
    performer_stats = rated_credits.groupBy(
        F.col("category").alias("role_name"), "name_id"
    ).agg(F.count("*").alias("film_count"), exact_mean("rating").alias("mean_rating"))
    with_names = skew_join(
        performer_stats, facts.distinct_people(catalogue.names), "name_id"
    )
    top_performers = top_per_group(
        with_names, ["role_name"], [F.desc("film_count"), "name_id"], k
    )
    renamed = top_performers.withColumnsRenamed(
        {"name_id": "role_id", "name": "actor_name"}
    )
    return renamed.select(
        "role_name", "place", "role_id", "actor_name", "film_count", "mean_rating"
    )


def resolve_known_for_films(catalogue: Catalogue) -> DataFrame:
    """Explode each person's `known_for_movies`, look up the titles and flag matching director and cast credits."""
    known_for = (
        catalogue.names.filter(F.col("id").isNotNull())
        .select(
            F.col("id").alias("name_id"),
            F.explode(parse_comma_list(F.col("known_for_movies"))).alias("movie_id"),
        )
        .distinct()
    )
    known_for = flag_matches(known_for, facts.credits(catalogue.directing), "directed")
    known_for = flag_matches(known_for, facts.credits(catalogue.cast), "performed")
    titles = facts.films(catalogue.movies).select(
        "movie_id", "title", F.lit(True).alias("film_known")
    )
    return skew_join(known_for, titles, "movie_id", "left").select(
        "name_id",
        "movie_id",
        "title",
        F.col("film_known").isNotNull().alias("film_known"),
        "directed",
        "performed",
    )
