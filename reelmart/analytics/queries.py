"""Entry points that each run one analytics query on a directory of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import estimates, films, genres, people
from reelmart.sources.catalogue import Catalogue


def film_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per film with its rating, genres, directors and cast size."""
    return films.build_film_overview(Catalogue.read(spark, data_dir))


def release_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up release counts and mean ratings by day, month, year and overall."""
    return films.build_calendar_rollup(Catalogue.read(spark, data_dir))


def country_language_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per country and per language, with fractional credit for films that list several."""
    return films.count_films_by_country_and_language(
        Catalogue.read(spark, data_dir).movies
    )


def studio_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 production companies per year by revenue, with their market share."""
    return films.rank_studios_by_revenue(Catalogue.read(spark, data_dir).movies)


def runtime_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film runtime statistics per release year."""
    return films.summarize_runtimes_by_year(Catalogue.read(spark, data_dir).movies)


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre, release year and country, with all subtotals."""
    return genres.build_rating_cube(Catalogue.read(spark, data_dir))


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film count, share of releases and rolling mean rating per genre and year."""
    return genres.compute_yearly_trends(Catalogue.read(spark, data_dir))


def most_popular_films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 films per genre by vote count."""
    return genres.rank_films_by_votes(Catalogue.read(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and mean rating for each pair of co-occurring genres."""
    return genres.compute_pair_lift(Catalogue.read(spark, data_dir))


def rating_revenue_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of rating and log revenue per genre."""
    return genres.correlate_rating_with_revenue(Catalogue.read(spark, data_dir))


def director_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's film count and rating statistics."""
    return people.build_director_scorecards(Catalogue.read(spark, data_dir))


def successful_director_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directors' mean film count, height and debut age per rating band."""
    return people.summarize_directors_by_rating(Catalogue.read(spark, data_dir))


def director_career_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's career timeline, with one row per film."""
    return people.build_career_timelines(Catalogue.read(spark, data_dir))


def namesake_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct directors who share a name."""
    return people.find_directors_with_same_name(Catalogue.read(spark, data_dir))


def top_performers_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 performers per credit category by rated film count."""
    return people.rank_performers_by_role(Catalogue.read(spark, data_dir))


def known_for_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve `known_for_movies` ids to films and check them against the credits."""
    return people.resolve_known_for_films(Catalogue.read(spark, data_dir))


def approx_cast_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct performers per genre, by year and overall."""
    return estimates.estimate_distinct_performers(Catalogue.read(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate USD revenue quantiles per genre."""
    return estimates.estimate_revenue_quantiles(Catalogue.read(spark, data_dir))


def approx_busiest_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter performers by their estimated share of all cast credits."""
    return estimates.find_heavy_hitter_performers(Catalogue.read(spark, data_dir).cast)
