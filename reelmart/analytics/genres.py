"""Genre analytics. Genre is a skewed, low-cardinality key, so rows are aggregated or limited before shuffling on it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.functions.measures import exact_mean, safe_divide
from reelmart.operators.joins import skew_join
from reelmart.operators.numbering import top_per_group
from reelmart.operators.products import spread_join
from reelmart.sources.catalogue import Catalogue
from reelmart.star.fact import DATE_KEY, DIRECTOR_KEY, GENRE_KEY, MOVIE_KEY, ROLE_KEY
from reelmart.storage.scratch import materialize


def _aggregate_rating_totals(films: DataFrame, *group_cols: str) -> DataFrame:
    """Compute additive counts and rating sums (`points`) that can be re-aggregated without losing precision."""
    agg_exprs = [
        F.count("*").alias("film_count"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("points"),
    ]
    return films.groupBy(*group_cols).agg(*agg_exprs)


def build_rating_cube(catalogue: Catalogue) -> DataFrame:
    """Aggregate rated films by genre, year and country, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions: genre = 4, year = 2, country = 1.
    A plain cube would count a film once per genre in the all-genre totals, so those are computed from film-level rows.
    """
    rated = facts.films(catalogue.movies).join(
        facts.rated_films(catalogue.ratings), "movie_id"
    )
    with_genres = rated.join(facts.film_genres(catalogue.genres), "movie_id", "left")
    by_genre = _aggregate_rating_totals(
        with_genres, "genre", "release_year", "country"
    ).withColumn("any_genre", F.lit(0))
    all_genres = _aggregate_rating_totals(rated, "release_year", "country").withColumn(
        "any_genre", F.lit(1)
    )
    genre_cols = ["any_genre", "genre"]
    grouping_sets = [
        genre_cols + cols
        for cols in (["release_year", "country"], ["release_year"], ["country"], [])
    ]
    grouping_id = (
        4 * F.col("any_genre") + 2 * F.grouping("release_year") + F.grouping("country")
    )
    return (
        by_genre.unionByName(all_genres, allowMissingColumns=True)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grouping_id.cast("long").alias("rolled_up"),
            F.sum("film_count").alias("film_count"),
            safe_divide(F.sum("points"), F.sum("rated")).alias("mean_rating"),
        )
        .select(
            "rolled_up", "genre", "release_year", "country", "film_count", "mean_rating"
        )
    )


def compute_yearly_trends(catalogue: Catalogue) -> DataFrame:
    """Compute film count, share of all releases and three-year rolling mean rating per genre and year."""
    released = facts.films(catalogue.movies).filter(F.col("release_year").isNotNull())
    with_ratings = released.join(
        facts.film_ratings(catalogue.ratings), "movie_id", "left"
    )
    genre_totals = _aggregate_rating_totals(
        facts.join_genres(catalogue.genres, with_ratings), "genre", "release_year"
    )
    yearly_totals = released.groupBy("release_year").agg(
        F.count("*").alias("all_films")
    )
    genre_window = Window.partitionBy("genre").orderBy("release_year")
    prev_year_count = F.zeroifnull(
        F.sum("film_count").over(genre_window.rangeBetween(-1, -1))
    )
    rolling_window = genre_window.rangeBetween(-2, 0)
    return genre_totals.join(yearly_totals, "release_year").select(
        "genre",
        "release_year",
        "film_count",
        safe_divide("film_count", "all_films").alias("year_share"),
        (F.col("film_count") - prev_year_count).alias("count_change"),
        safe_divide(
            F.sum("points").over(rolling_window), F.sum("rated").over(rolling_window)
        ).alias("rolling_rating"),
    )


def rank_films_by_votes(catalogue: Catalogue, k: int = 10) -> DataFrame:
    """Return the top `k` films per genre by vote count."""
    vote_counts = facts.film_ratings(catalogue.ratings).filter(
        F.col("total_votes").isNotNull()
    )
    films = facts.join_genres(
        catalogue.genres, facts.films(catalogue.movies).join(vote_counts, "movie_id")
    )
    top_films = top_per_group(films, ["genre"], [F.desc("total_votes"), "movie_id"], k)
    return top_films.select(
        "genre", "place", "movie_id", "title", "total_votes", "rating"
    )


def compute_pair_lift(catalogue: Catalogue) -> DataFrame:
    """Compute film count, lift and mean rating for each pair of co-occurring genres."""
    links = materialize(facts.film_genres(catalogue.genres), "genre_links")
    with_ratings = skew_join(
        links.toDF("movie_id", "genre_a"),
        facts.film_ratings(catalogue.ratings),
        "movie_id",
        "left",
    )
    pair_stats = (
        spread_join(with_ratings, links.toDF("movie_id", "genre_b"), "movie_id")
        .filter(F.col("genre_a") < F.col("genre_b"))
        .groupBy("genre_a", "genre_b")
        .agg(
            F.count("*").alias("film_count"), exact_mean("rating").alias("mean_rating")
        )
    )
    genre_counts = links.groupBy("genre").agg(F.count("*").cast("double"))
    total_films = links.agg(F.count_distinct("movie_id").cast("double")).scalar()
    lift = F.col("film_count") * total_films / (F.col("films_a") * F.col("films_b"))
    return (
        pair_stats.join(genre_counts.toDF("genre_a", "films_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "films_b"), "genre_b")
        .select("genre_a", "genre_b", "film_count", lift.alias("lift"), "mean_rating")
    )


def correlate_rating_with_revenue(catalogue: Catalogue) -> DataFrame:
    """Compute the Pearson correlation of rating and log revenue per genre; null if either has zero variance."""
    with_revenue = facts.films(catalogue.movies).filter(F.col("revenue") > 0)
    films = facts.join_genres(
        catalogue.genres,
        with_revenue.join(facts.rated_films(catalogue.ratings), "movie_id"),
    )
    rating = F.col("rating").cast("double")
    log_revenue = F.log("revenue")
    has_variance = (F.min(rating) < F.max(rating)) & (
        F.min(log_revenue) < F.max(log_revenue)
    )
    # The built-in `corr` fails in ANSI mode on groups with zero variance.
    correlation = safe_divide(
        F.covar_pop(rating, log_revenue),
        F.stddev_pop(rating) * F.stddev_pop(log_revenue),
    )
    return films.groupBy("genre").agg(
        F.count("*").alias("film_count"),
        F.avg("revenue").alias("mean_revenue"),
        F.when(has_variance, correlation).alias("correlation"),
    )


def aggregate_star_by_genre_and_year(
    fact: DataFrame, dim_genres: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Aggregate the stored star schema by genre and release year.

    `row_mean_rating` is a naive mean over fact rows, so each film is weighted by its director and cast fan-out;
    `film_mean_rating` is unweighted.
    """
    release_years = dim_date.select(
        F.col("date_id").alias(DATE_KEY), F.col("year").alias("release_year")
    )
    fact_with_year = skew_join(
        fact.filter(F.col(GENRE_KEY).isNotNull()), release_years, DATE_KEY
    )
    group_cols = [GENRE_KEY, "release_year"]
    weight = F.when(F.col("rating").isNotNull(), F.col("count"))
    film_stats = (
        fact_with_year.groupBy(*group_cols, MOVIE_KEY, "rating")
        .count()
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("fact_rows"),
            F.count_distinct(MOVIE_KEY).alias("film_count"),
            safe_divide(F.sum(F.col("rating") * weight), F.sum(weight)).alias(
                "row_mean_rating"
            ),
            exact_mean("rating").alias("film_mean_rating"),
        )
    )
    people_stats = fact_with_year.groupBy(group_cols).agg(
        F.count_distinct(DIRECTOR_KEY).alias("director_count"),
        F.count_distinct(ROLE_KEY).alias("performer_count"),
    )
    summary = film_stats.join(people_stats, group_cols).join(
        dim_genres.withColumnRenamed("genre_id", GENRE_KEY), GENRE_KEY
    )
    count_cols = ["fact_rows", "film_count", "director_count", "performer_count"]
    return summary.select(
        "genre", "release_year", *count_cols, "row_mean_rating", "film_mean_rating"
    )
