"""Find films with largely overlapping credits using an exact set-similarity join.

Candidates come from prefix filtering. Each team is sorted by ascending credit frequency, so similar teams must
share a member in their prefixes. Only prefixes are joined, and prolific people sort last and add no candidates
(Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). Candidates are
then verified against both full teams.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.functions.measures import safe_divide
from reelmart.operators.joins import skew_join
from reelmart.operators.numbering import number_rows
from reelmart.operators.products import spread_join
from reelmart.sources.catalogue import Catalogue
from reelmart.storage.scratch import materialize


def _sort_teams_by_frequency(credits: DataFrame, min_size: int) -> DataFrame:
    """Return credits with team `size` and `rest`, the length of the frequency-sorted suffix starting at that person."""
    film_counts = credits.groupBy("name_id").agg(F.count("*").alias("films"))
    numbered = number_rows(
        skew_join(credits, film_counts, "name_id"),
        ["movie_id", "films", "name_id"],
        "number",
    )
    teams = numbered.groupBy("movie_id").agg(
        F.count("*").alias("size"), F.max("number").alias("last")
    )
    members = skew_join(
        numbered.filter(F.col("films") > 1),
        teams.filter(F.col("size") >= min_size),
        "movie_id",
    )
    return members.select(
        "name_id",
        "movie_id",
        "size",
        (F.col("last") - F.col("number") + 1).alias("rest"),
    )


def find_similar_teams(
    catalogue: Catalogue, min_shared: int = 3, min_similarity: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return film pairs with at least `min_shared` people in common and at least `min_similarity` Jaccard similarity."""

    def meets_thresholds(overlap: Column, size: Column, other_size: Column) -> Column:
        union_size = size + other_size - overlap
        return (overlap >= min_shared) & (
            overlap * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )

    members = materialize(
        _sort_teams_by_frequency(
            facts.credits(catalogue.directing, catalogue.cast), min_shared
        ),
        "teams",
    )
    size = F.col("size")
    suffix_size = F.col("rest")
    other_size = F.col("other_size")
    # Prefixes assume the best case: the smaller team matches one of equal size, and the larger a subset of itself.
    smaller_prefixes = members.filter(meets_thresholds(suffix_size, size, size))
    larger_prefixes = members.filter(
        meets_thresholds(suffix_size, size, suffix_size)
    ).toDF("name_id", "other_id", "other_size", "other_rest")
    pair_cols = ["movie_id", "size", "other_id", "other_size"]
    candidates = (
        spread_join(smaller_prefixes, larger_prefixes, "name_id")
        .filter(
            (size < other_size)
            | ((size == other_size) & (F.col("movie_id") < F.col("other_id")))
        )
        .filter(meets_thresholds(F.least("rest", "other_rest"), size, other_size))
        .select(pair_cols)
        .distinct()
    )
    credits = members.select("movie_id", "name_id")
    candidate_members = spread_join(
        materialize(candidates, "candidates"), credits, "movie_id"
    )
    shared_members = skew_join(
        candidate_members,
        credits.toDF("other_id", "name_id"),
        ["other_id", "name_id"],
        "left_semi",
    )
    overlap = F.col("shared_people")
    overlap_counts = shared_members.groupBy(pair_cols).agg(
        F.count("*").alias("shared_people")
    )
    return overlap_counts.filter(meets_thresholds(overlap, size, other_size)).select(
        F.least("movie_id", "other_id").alias("movie_a"),
        F.greatest("movie_id", "other_id").alias("movie_b"),
        overlap,
        safe_divide(overlap, size + other_size - overlap).alias("similarity"),
    )
