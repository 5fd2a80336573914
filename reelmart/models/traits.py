"""Categorical film features in long format, with any number of (`kind`, `value`) rows per film."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.parsing import parse_comma_list
from reelmart.sources.schemas import NULL_TOKENS

# Models train on films before this year. Films from this year onwards are held out for evaluation.
HOLDOUT_YEAR = 2020


def extract_feature(df: DataFrame, kind: str, value: Column | str) -> DataFrame:
    features = df.select("movie_id", F.lit(kind), value).toDF(
        "movie_id", "kind", "value"
    )
    return features.filter(F.col("value").isNotNull())


def extract_country_features(films: DataFrame) -> DataFrame:
    return extract_feature(
        films,
        "country",
        F.explode(parse_comma_list(F.col("country"), ignore=NULL_TOKENS)),
    )


def extract_title_features(films: DataFrame) -> DataFrame:
    """Tokenise each full title into distinct lowercase words, in any Unicode script."""
    words = F.regexp_extract_all(F.lower("title"), F.lit(r"([\p{L}\p{M}\p{N}]+)"))
    return extract_feature(films, "word", F.explode(F.array_distinct(words)))
