"""Approximate aggregations using mergeable sketches, which shuffle fixed-size state per group instead of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.operators.joins import skew_join
from reelmart.sources.catalogue import Catalogue

# A theta sketch with 2^14 entries is exact up to that many distinct values, with a 0.8% standard error above that.
SKETCH_BITS = 14

QUANTILES_PCT = (25, 50, 75, 90, 99)
# A quantile's rank error is at most the film count divided by this value.
QUANTILE_ACCURACY = 5_000

# A heavy hitter accounts for at least 1/N of all cast credits.
HEAVY_HITTER_ONE_IN = 1_000
# Per-partition sketches are pre-merged into at most this many before the final single-task merge.
MERGE_TASKS = 512


def estimate_distinct_performers(catalogue: Catalogue) -> DataFrame:
    """Estimate distinct performers per genre and year. A null `release_year` marks the total across all years."""
    release_years = (
        facts.films(catalogue.movies).select("movie_id", "release_year").dropna()
    )
    credits = catalogue.cast.filter(F.col("name_id").isNotNull())
    # Hint a sort-merge join so parallelism scales with credits; the planner would misestimate the film side as larger.
    performers = skew_join(
        credits,
        facts.join_genres(catalogue.genres, release_years).hint("merge"),
        "movie_id",
    )
    # Hash the ids because the sketch ignores empty strings.
    yearly_sketches = performers.groupBy("genre", "release_year").agg(
        F.theta_sketch_agg(F.xxhash64("name_id"), SKETCH_BITS).alias("sketch")
    )
    return yearly_sketches.groupingSets(
        [["genre", "release_year"], ["genre"]], "genre", "release_year"
    ).agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
            "performer_count"
        )
    )


def estimate_revenue_quantiles(catalogue: Catalogue) -> DataFrame:
    """Estimate USD revenue quantiles per genre."""
    films_with_revenue = facts.films(catalogue.movies).filter(
        F.col("revenue").isNotNull()
    )
    quantiles = F.percentile_approx(
        "revenue", [pct / 100 for pct in QUANTILES_PCT], QUANTILE_ACCURACY
    )
    quantiles_by_pct = F.map_from_arrays(
        F.lit(list(QUANTILES_PCT)).cast("array<long>"), quantiles
    )
    return (
        facts.join_genres(catalogue.genres, films_with_revenue)
        .groupBy("genre")
        .agg(F.count("*").alias("film_count"), quantiles_by_pct.alias("quantiles"))
        .select("*", F.explode("quantiles").alias("quantile_pct", "revenue"))
        .select("genre", "quantile_pct", "film_count", "revenue")
    )


def find_heavy_hitter_performers(
    cast: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find performers with at least `1 / one_in` of all cast credits, such as placeholders for unbilled performers.

    The frequent-items sketch uses ten counters per possible heavy hitter. It never undercounts, and
    overcounts by at most 0.3 times the threshold.
    """
    num_counters = 10 * one_in
    sketches = (
        cast.filter(F.col("name_id").isNotNull())
        .groupBy(F.spark_partition_id() % MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate(name_id, {num_counters})").alias("sketch"),
            F.count("*").alias("credits"),
        )
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * one_in})"
    )
    summary = sketches.groupBy(F.lit(True)).agg(
        top_items.alias("top"), F.sum("credits").alias("total_credits")
    )
    candidates = summary.select(
        F.inline("top").alias("name_id", "credit_count"), "total_credits"
    )
    return candidates.filter(F.col("credit_count") * one_in >= F.col("total_credits"))
