"""Suggest repairs for values that differ from a valid value only in case or leading and trailing spaces.

The star schema compares strings exactly, so such values fail to join or are counted as separate groups. No data
is modified: the suggestions are intended for the source data owner.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import skew_join, union_all
from reelmart.quality.checks import STAGING_FOREIGN_KEYS, foreign_key_violations
from reelmart.sources.catalogue import Catalogue


def _normalize_text(column: str) -> Column:
    return F.lower(F.trim(column)).alias("folded")


def suggest_key_repairs(catalogue: Catalogue) -> DataFrame:
    """Suggest an id for each orphan film or person key that matches exactly one existing id after normalization."""
    ids = union_all(
        catalogue[parent].select(
            F.lit(column).alias("column_name"), _normalize_text("id"), "id"
        )
        for column, (_, parent) in STAGING_FOREIGN_KEYS.items()
    )
    suggested_key = F.when(F.min("id") == F.max("id"), F.min("id")).alias(
        "suggested_key"
    )
    unambiguous = ids.groupBy("column_name", "folded").agg(suggested_key).dropna()
    orphans = foreign_key_violations(catalogue)
    repairs = skew_join(
        orphans.select("*", _normalize_text("missing_key")),
        unambiguous,
        ["column_name", "folded"],
    )
    return repairs.select(*orphans.columns, "suggested_key")


def suggest_spelling_repairs(catalogue: Catalogue) -> DataFrame:
    """Suggest the most frequent spelling for each variant of a genre or credit category."""
    labels = union_all(
        df.select(F.lit(column).alias("column_name"), F.col(column).alias("spelling"))
        for df, column in [(catalogue.genres, "genre"), (catalogue.cast, "category")]
    )
    counts = labels.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count"), _normalize_text("spelling")
    )
    most_frequent = F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"].alias(
        "suggested_spelling"
    )
    canonical = counts.groupBy("column_name", "folded").agg(most_frequent)
    variants = skew_join(counts, canonical, ["column_name", "folded"])
    return variants.filter(F.col("spelling") != F.col("suggested_spelling")).drop(
        "folded"
    )
