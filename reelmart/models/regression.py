"""Ridge regression models for film ratings and revenue.

The cardinality of people and studios grows with the catalogue, so they are target-encoded rather than one-hot
encoded. Joins and aggregations compute each value's mean effect on the training films, and the regression
fits one coefficient per feature kind. The model therefore has about a dozen coefficients at any scale.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.models.traits import (
    HOLDOUT_YEAR,
    extract_country_features,
    extract_feature,
)
from reelmart.operators.joins import skew_join, union_all
from reelmart.sources.catalogue import Catalogue
from reelmart.sources.schemas import HIGHEST_RATING, LOWEST_RATING
from reelmart.storage.scratch import materialize

# Pseudo-count, in films, that smooths each target encoding towards the global mean.
PRIOR_FILMS = 2.0
RIDGE_PENALTY = 0.005

_MAX_LOG_AMOUNT = math.log(2**63)


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(float(lower))), F.lit(float(upper)))


def _target_encode_features(
    films: DataFrame, features: Mapping[str, DataFrame], target_mean: float
) -> DataFrame:
    """Return each film's mean target encoding per feature kind, using leave-one-out for training films."""
    residuals = films.select(
        "movie_id", (F.col("target") - target_mean).alias("residual")
    )
    feature_residuals = skew_join(union_all(features.values()), residuals, "movie_id")
    feature_stats = feature_residuals.groupBy("kind", "value").agg(
        F.sum("residual").alias("total"), F.count("residual").alias("films")
    )
    other_film_count = F.col("films") - F.col("residual").isNotNull().cast("int")
    effect = (F.zeroifnull("total") - F.zeroifnull("residual")) / (
        other_film_count + PRIOR_FILMS
    )
    effect_cols = [
        F.avg(F.when(F.col("kind") == kind, effect)).alias(f"{kind}_effect")
        for kind in features
    ]
    return (
        skew_join(feature_residuals, feature_stats, ["kind", "value"])
        .groupBy("movie_id")
        .agg(*effect_cols)
    )


def _predict(
    films: DataFrame,
    numeric_features: Mapping[str, Column],
    build_categorical_features: Callable[[DataFrame], Mapping[str, DataFrame]],
    default: float,
) -> DataFrame:
    """Train on films with a non-null `target` and add a `prediction` column, using `default` if there are none."""
    films = materialize(films, "films")
    target_mean = films.agg(F.avg("target")).first()[0]
    if target_mean is None:
        return films.withColumn("prediction", F.lit(default))

    effects = _target_encode_features(
        films, build_categorical_features(films), target_mean
    )
    features = {name: F.zeroifnull(name) for name in effects.columns[1:]}
    for name, column in numeric_features.items():
        features |= {
            name: F.zeroifnull(column.cast("double")),
            f"{name}_missing": column.isNull().cast("double"),
        }
    examples = materialize(
        films.join(effects, "movie_id", "left").withColumns(features), "examples"
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    # Disable standardisation so the penalty also suppresses low-variance features, which carry only noise.
    ridge = LinearRegression(
        labelCol="target",
        regParam=RIDGE_PENALTY,
        standardization=False,
        solver="normal",
    )
    model = ridge.fit(vectors.filter(F.col("target").isNotNull()))
    # Round because the last digits depend on the floating-point summation order across tasks.
    return model.transform(vectors).withColumn("prediction", F.round("prediction", 4))


def _prepare_films(catalogue: Catalogue, target: Column) -> DataFrame:
    films = facts.films(catalogue.movies).join(
        facts.film_ratings(catalogue.ratings), "movie_id", "left"
    )
    return films.withColumn("target", target).drop(
        "title", "languages", "worldwide_gross_income"
    )


def _build_production_features(
    catalogue: Catalogue, films: DataFrame
) -> dict[str, DataFrame]:
    return {
        "genre": extract_feature(facts.film_genres(catalogue.genres), "genre", "genre"),
        "country": extract_country_features(films),
        "studio": extract_feature(films, "studio", "production_company"),
    }


def predict_ratings(
    catalogue: Catalogue, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return actual and predicted ratings for films from `holdout_year` onwards, training on earlier films."""

    def build_categorical_features(films: DataFrame) -> dict[str, DataFrame]:
        return _build_production_features(catalogue, films) | {
            "director": extract_feature(
                facts.credits(catalogue.directing), "director", "name_id"
            ),
            "cast": extract_feature(facts.credits(catalogue.cast), "cast", "name_id"),
        }

    films = _prepare_films(
        catalogue, F.when(F.col("year") < holdout_year, F.col("rating").cast("double"))
    )
    rating_midpoint = (LOWEST_RATING + HIGHEST_RATING) / 2
    scored = _predict(
        films.drop("revenue"),
        {"log_minutes": F.log("duration")},
        build_categorical_features,
        rating_midpoint,
    )
    return scored.filter(F.col("year") >= holdout_year).select(
        "movie_id",
        "rating",
        _clip(F.col("prediction"), LOWEST_RATING, HIGHEST_RATING).alias(
            "predicted_rating"
        ),
    )


def predict_revenue(
    catalogue: Catalogue, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Train on films before `holdout_year` with positive dollar revenue, and estimate revenue for all others."""
    revenue = F.when(F.col("revenue") > 0, F.col("revenue"))
    films = _prepare_films(
        catalogue, F.when(F.col("year") < holdout_year, F.log(revenue))
    )
    numeric_features = {
        "log_votes": F.log("total_votes"),
        "log_minutes": F.log("duration"),
        "acclaim": F.col("rating"),
    }
    scored = _predict(
        films,
        numeric_features,
        lambda df: _build_production_features(catalogue, df),
        default=0.0,
    )
    estimate = F.exp(_clip(F.col("prediction"), 0, _MAX_LOG_AMOUNT))
    return scored.filter(F.col("target").isNull()).select(
        "movie_id", revenue.alias("revenue"), estimate.alias("estimated_revenue")
    )
