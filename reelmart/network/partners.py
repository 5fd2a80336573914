"""Find frequent collaborators.

Self-joining a film's credits is quadratic in their number. Credits in large casts are therefore pruned from
pair generation when every relevant pair is guaranteed to be found without them. Pruned credits are then looked
up only for pairs generated elsewhere, so counts stay exact. The remaining pairs are distributed across all tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.functions.measures import exact_mean, safe_divide
from reelmart.operators.grouping import frequent_keys, join_by_hash
from reelmart.operators.joins import distinct_keys, skew_join
from reelmart.operators.numbering import top_per_group
from reelmart.operators.products import spread_join
from reelmart.session import bounded_task_count, task_count
from reelmart.sources.catalogue import Catalogue
from reelmart.storage.scratch import materialize, write_scratch

# Partner count above which a cast is large. In other films, a credit generates at most this many pairs.
CROWD = 64
# People with more credits than this are hot keys, salted so that several tasks count their co-stars.
BUSY = 5_000

_CREDIT = ["movie_id", "partner_id"]


def _filter_to_large_casts(partners: DataFrame, crowd: int) -> DataFrame:
    large_casts = (
        partners.groupBy("movie_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > crowd)
    )
    return skew_join(partners, materialize(large_casts, "crowded_films"), "movie_id")


def _build_collaboration_pairs(
    people: DataFrame, partners: DataFrame, prunable_credits: DataFrame
) -> DataFrame:
    """Return one row per person, partner and shared film, for pairs linked by at least one unpruned credit."""
    not_self_pair = F.col("name_id") != F.col("partner_id")
    snapshot = write_scratch(prunable_credits.select(partners.columns), "held_back")
    if not snapshot.row_count:
        return spread_join(people, partners, "movie_id").filter(not_self_pair)

    pruned = snapshot.read(people.sparkSession)
    retained = materialize(skew_join(partners, pruned, _CREDIT, "left_anti"), "offered")
    partially_pruned_partners = skew_join(
        retained, distinct_keys(pruned, "partner_id"), "partner_id", "left_semi"
    )
    candidate_pairs = (
        spread_join(people, partially_pruned_partners, "movie_id")
        .select("name_id", "partner_id")
        .distinct()
    )
    people_in_pruned_films = skew_join(
        people, distinct_keys(pruned, "movie_id"), "movie_id", "left_semi"
    )
    lookup_keys = spread_join(
        materialize(candidate_pairs, "open_pairs"), pruned, "partner_id"
    )
    recovered_pairs = skew_join(
        lookup_keys, people_in_pruned_films, ["movie_id", "name_id"], "left_semi"
    )
    return (
        spread_join(people, retained, "movie_id")
        .unionByName(recovered_pairs)
        .filter(not_self_pair)
    )


def _find_prunable_credits(partners: DataFrame, k: int, crowd: int) -> DataFrame:
    """Return large-cast credits that are not needed to identify anyone's top `k` co-stars.

    Films are bucketed into tiers by cast size. People with identical film sets in a tier and above share the
    same number of those films with anyone else. Ties are broken by the smaller id, so a pair whose smallest
    shared film is in that tier only needs the first `k` + 1 people with each film set.
    """
    large_cast_credits = _filter_to_large_casts(partners, crowd).withColumn(
        "tier", F.floor(F.log2("size"))
    )
    tier_window = Window.partitionBy("partner_id").orderBy(F.desc("tier"))
    # Use a 128-bit fingerprint because a prolific person's film set can be arbitrarily large.
    fingerprint_parts = [
        F.bit_xor(F.bit_xor(F.xxhash64(F.lit(seed), "movie_id"))).over(tier_window)
        for seed in (1, 2)
    ]
    fingerprints = large_cast_credits.groupBy("partner_id", "tier").agg(
        F.array(*fingerprint_parts).alias("films")
    )
    representatives = top_per_group(
        fingerprints, ["tier", "films"], ["partner_id"], k + 1
    )
    return skew_join(
        large_cast_credits, representatives, ["partner_id", "tier"], "left_anti"
    )


def find_top_costars(cast: DataFrame, k: int = 3, crowd: int = CROWD) -> DataFrame:
    """Return each performer's top `k` co-stars by shared film count, breaking ties by the smaller id."""
    spark = cast.sparkSession
    credits = write_scratch(facts.credits(cast), "credits")
    people = credits.read(spark)
    partners = people.toDF(*_CREDIT)
    pairs = _build_collaboration_pairs(
        people, partners, _find_prunable_credits(partners, k, crowd)
    )
    group_keys = ["name_id"]
    hot_keys = frequent_keys(people, group_keys, BUSY, credits.row_count)
    if hot_keys is not None:
        salt = F.pmod(F.xxhash64("partner_id"), F.ceil(F.col("_rows") / BUSY))
        pairs = join_by_hash(pairs, group_keys, hot_keys, "left").withColumn(
            "_salt", salt
        )
        group_keys = ["name_id", "_salt"]
    # Co-locate each person's pairs so that all but the top `k` are dropped before any further shuffle.
    partitioned = pairs.repartition(
        max(task_count(spark), bounded_task_count(spark, 2 * credits.row_count)),
        *group_keys,
    )
    pair_counts = partitioned.groupBy(
        *group_keys, F.col("partner_id").alias("costar_id")
    ).agg(F.count("*").alias("shared_films"))
    top_costars = top_per_group(
        pair_counts, ["name_id"], [F.desc("shared_films"), "costar_id"], k
    )
    return top_costars.select("name_id", "place", "costar_id", "shared_films")


def find_partnerships(
    catalogue: Catalogue, min_films: int = 3, crowd: int = CROWD
) -> DataFrame:
    """Return director-performer pairs with at least `min_films` shared films, and those films' mean rating.

    Up to `min_films` - 1 of each director's largest films are pruned, since every qualifying pair shares another.
    """
    director_credits = facts.credits(catalogue.directing).toDF(*_CREDIT)
    film_counts = (
        director_credits.groupBy("partner_id")
        .agg(F.count("*").alias("career"))
        .filter(F.col("career") >= min_films)
    )
    ratings = facts.film_ratings(catalogue.ratings).select("movie_id", "rating")
    eligible_credits = skew_join(director_credits, film_counts, "partner_id")
    partners = materialize(
        skew_join(eligible_credits, ratings, "movie_id", "left"), "directed"
    )
    prunable_credits = top_per_group(
        _filter_to_large_casts(partners, crowd),
        ["partner_id"],
        [F.desc("size"), "movie_id"],
        min_films - 1,
    )
    return (
        _build_collaboration_pairs(
            materialize(facts.credits(catalogue.cast), "credits"),
            partners,
            prunable_credits,
        )
        .groupBy(
            F.col("partner_id").alias("director_id"),
            F.col("name_id").alias("performer_id"),
        )
        .agg(
            F.count("*").alias("film_count"),
            safe_divide(F.count("*"), F.max("career")).alias("director_share"),
            exact_mean("rating").alias("mean_rating"),
        )
        .filter(F.col("film_count") >= min_films)
    )
