"""Recommend performers to directors.

Directors are clustered by the performers they share (the `circle` column). A performer's score for a director is their
film count within that cluster plus a weighted global popularity term. All directors in a cluster therefore share
one ranked list, and each director's top candidates are found exactly without scoring every pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.functions.measures import to_fixed_point
from reelmart.models.traits import HOLDOUT_YEAR
from reelmart.operators.grouping import aggregate_by_key
from reelmart.operators.joins import null_safe_join, skew_join, union_all
from reelmart.operators.numbering import explode_ranges, number_rows, top_per_group
from reelmart.operators.products import spread_join
from reelmart.session import bounded_task_count
from reelmart.sources.catalogue import Catalogue
from reelmart.storage.scratch import materialize, write_scratch

# Having worked with every director is worth this many films within the cluster. On the sample catalogue no other
# weight scores higher in `validate_weights`, which only uses films from before the holdout year.
POPULARITY_WEIGHT = 10.0
# Length of the validation window just before the holdout year. Weights are compared by predicting its new pairs.
VALIDATION_YEARS = 5

_PAIR = ["director_id", "performer_id"]


def _get_training_pairs(catalogue: Catalogue, holdout_year: int) -> DataFrame:
    """Return the director-performer pairs from before `holdout_year`, with their number of shared `films`."""
    training_films = facts.films(catalogue.movies).filter(F.col("year") < holdout_year)
    directed = skew_join(
        facts.credits(catalogue.directing), training_films, "movie_id", "left_semi"
    )
    cast = catalogue.cast.select("movie_id", "name_id")
    performed = aggregate_by_key(cast, cast.columns, facts.credits).toDF(
        "movie_id", "performer_id"
    )
    performed = materialize(performed, "performed")
    pairs = spread_join(
        performed,
        materialize(directed.toDF("movie_id", "director_id"), "directed"),
        "movie_id",
    )
    return (
        pairs.filter(F.col("director_id") != F.col("performer_id"))
        .groupBy(_PAIR)
        .agg(F.count("*").alias("films"))
    )


def _cluster_directors(
    pairs: DataFrame, cast_counts: DataFrame, popularity: DataFrame, num_tasks: int
) -> DataFrame:
    """Assign each director a cluster id, `circle`.

    For each of their directors, a performer votes for the other director they have the highest affinity with. A
    director's peer is the one with the highest weighted vote. Two mutual peers and their followers form a cluster.
    """
    affinity = F.col("films") / F.sqrt("troupe")
    ranked = top_per_group(
        skew_join(pairs, cast_counts, "director_id"),
        ["performer_id"],
        [affinity.desc(), "director_id"],
        2,
    )
    top_directors = ranked.groupBy("performer_id").agg(
        F.min_by("director_id", "place").alias("home"),
        F.max_by("director_id", "place").alias("second_home"),
    )
    peer = F.when(
        F.col("home") == F.col("director_id"), F.col("second_home")
    ).otherwise(F.col("home"))
    vote = F.when(
        peer != F.col("director_id"),
        to_fixed_point(F.col("films") / F.sqrt("directors")),
    )
    votes = (
        skew_join(pairs, top_directors.join(popularity, "performer_id"), "performer_id")
        .select("director_id", peer.alias("peer"), vote.alias("vote"))
        .repartition(num_tasks, "director_id", "peer")
        .groupBy("director_id", "peer")
        .agg(F.sum("vote").alias("votes"))
    )
    peers = votes.groupBy("director_id").agg(
        F.max(F.struct("votes", "peer"))["peer"].alias("peer")
    )
    two_hop_peers = skew_join(peers, peers.toDF("peer", "peer_of_peer"), "peer")
    return two_hop_peers.select(
        "director_id", F.least("peer", "peer_of_peer").alias("circle")
    )


def _rank_candidates(
    pairs: DataFrame, directors: DataFrame, popularity: DataFrame, weight: float
) -> DataFrame:
    """Rank performers per cluster, plus a popularity fallback (null `circle`) for those with no films in a cluster.

    All rankings share one row numbering, best first within each, so a slice of a ranking is a range of `entry`.
    """
    clustered_pairs = skew_join(pairs, directors, "director_id")
    film_counts = clustered_pairs.groupBy("circle", "performer_id").agg(
        F.sum("films").alias("films")
    )
    entries = union_all(
        [skew_join(film_counts, popularity, "performer_id"), popularity]
    )
    score = F.zeroifnull("films") + F.col("directors") * weight
    scored = entries.select("circle", "performer_id", score.alias("score"))
    return number_rows(scored, ["circle", F.desc("score"), "performer_id"], "entry")


def _select_candidates(directors: DataFrame, rankings: DataFrame, k: int) -> DataFrame:
    """Select the top entries of each director's cluster ranking and of the fallback ranking.

    Only past performers (counted in `troupe`) and the director are excluded, so `troupe` + 1 + `k` entries suffice.
    """
    bounds = rankings.groupBy("circle").agg(
        F.min("entry").alias("first"), F.max("entry").alias("last")
    )
    exploded = directors.withColumn("circle", F.explode(F.array("circle", F.lit(None))))
    cutoff = F.least("last", F.col("first") + F.col("troupe") + k)
    ranges = null_safe_join(exploded, bounds, ["circle"], "inner").select(
        "director_id", "first", cutoff.alias("last")
    )
    return skew_join(
        explode_ranges(ranges, "first", "last", "entry"), rankings, "entry"
    ).select(*_PAIR, "score")


def _recommend(pairs: DataFrame, k: int, popularity_weight: float) -> DataFrame:
    spark = pairs.sparkSession
    pair_count = pairs.count()
    cast_counts = pairs.groupBy("director_id").agg(F.count("*").alias("troupe"))
    popularity = materialize(
        pairs.groupBy("performer_id").agg(F.count("*").alias("directors")), "popularity"
    )
    clusters = _cluster_directors(
        pairs, cast_counts, popularity, bounded_task_count(spark, pair_count)
    )
    snapshot = write_scratch(clusters.join(cast_counts, "director_id"), "circles")
    directors = snapshot.read(spark)

    rankings = _rank_candidates(
        pairs, directors, popularity, popularity_weight / max(snapshot.row_count, 1)
    )
    scored_pairs = _select_candidates(directors, rankings, k)
    # A pair occurs at most three times, so map-side aggregation would use up memory without reducing the shuffle.
    max_scored_pairs = 2 * (
        pair_count + min(k + 1, popularity.count()) * snapshot.row_count
    )
    candidates = (
        union_all([scored_pairs, pairs])
        .repartition(bounded_task_count(spark, max_scored_pairs + pair_count), *_PAIR)
        .groupBy(_PAIR)
        .agg(F.max("score").alias("score"), F.max("films").alias("films"))
        .filter(
            F.col("films").isNull() & (F.col("director_id") != F.col("performer_id"))
        )
    )
    top_k = top_per_group(
        candidates, ["director_id"], [F.desc("score"), "performer_id"], k
    )
    return top_k.select("director_id", "place", "performer_id")


def recommended_performers(
    catalogue: Catalogue,
    k: int = 10,
    holdout_year: int = HOLDOUT_YEAR,
    popularity_weight: float = POPULARITY_WEIGHT,
) -> DataFrame:
    """Return each director's top `k` performers, excluding those they directed before `holdout_year`."""
    return _recommend(
        materialize(_get_training_pairs(catalogue, holdout_year), "past_pairs"),
        k,
        popularity_weight,
    )


def validate_weights(
    catalogue: Catalogue,
    weights: Sequence[float],
    k: int = 10,
    holdout_year: int = HOLDOUT_YEAR,
) -> dict[float, int]:
    """Count the new pairs in the validation window that each popularity weight predicts from earlier films."""
    train = materialize(
        _get_training_pairs(catalogue, holdout_year - VALIDATION_YEARS), "past_pairs"
    )
    ground_truth = materialize(
        _get_training_pairs(catalogue, holdout_year), "past_pairs"
    )
    return {
        weight: _recommend(train, k, weight)
        .join(ground_truth, _PAIR, "left_semi")
        .count()
        for weight in weights
    }
