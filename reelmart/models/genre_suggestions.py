"""Naive Bayes genre classifier. The model is a DataFrame because its vocabulary grows with the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.functions.measures import to_fixed_point
from reelmart.models.traits import HOLDOUT_YEAR, extract_title_features, extract_feature
from reelmart.operators.joins import flag_matches, distinct_keys, skew_join
from reelmart.session import bounded_task_count
from reelmart.sources.catalogue import Catalogue
from reelmart.storage.scratch import materialize

# Pseudo-count, in films, that smooths each feature's genre distribution towards the class priors.
PRIOR_FILMS = 20.0

# Typical upper bound on candidate genres per film, whatever the total genre count. Used only to size tasks.
_DEFAULT_CANDIDATES = 100


def suggest_genres(catalogue: Catalogue, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Train on films before `holdout_year` that have a genre, and predict the most likely genre for all others.

    The features are title words and directors. A feature only raises the scores of genres it co-occurred with
    in training, so the most common genre is the only other candidate that needs to be scored.
    """
    genres = facts.film_genres(catalogue.genres)
    films = flag_matches(
        facts.films(catalogue.movies),
        distinct_keys(catalogue.genres.dropna(), "movie_id"),
        "has_genre",
    )
    is_training = F.col("has_genre") & F.coalesce(
        F.col("year") < holdout_year, F.lit(False)
    )
    films = materialize(
        films.select("movie_id", "title", "has_genre", is_training.alias("learn")),
        "films",
    )
    films_to_score = films.filter(~F.col("learn")).select("movie_id", "has_genre")
    labels = skew_join(genres, films.filter("learn"), "movie_id", "left_semi")
    priors = materialize(
        labels.groupBy("genre").agg(F.count("*").alias("genre_films")), "priors"
    )
    top_genre, label_count = priors.agg(
        F.min(F.struct(-F.col("genre_films"), "genre")), F.sum("genre_films")
    ).first()
    if top_genre is None:
        return films_to_score.withColumn("suggested_genre", F.lit(None).cast("string"))

    features = extract_title_features(films).unionByName(
        extract_feature(facts.credits(catalogue.directing), "director", "name_id")
    )
    cooccurrences = (
        skew_join(features, labels, "movie_id")
        .groupBy("kind", "value", "genre")
        .count()
    )
    weight = F.log1p(
        F.col("count") / (PRIOR_FILMS * F.col("genre_films") / label_count)
    )
    effect = F.struct("genre", "genre_films", to_fixed_point(weight).alias("weight"))
    model = (
        skew_join(cooccurrences, priors, "genre")
        .groupBy("kind", "value")
        .agg(F.collect_list(effect).alias("effects"))
    )

    feature_effects = skew_join(
        skew_join(features, films_to_score, "movie_id"), model, ["kind", "value"]
    )
    fallback_fields = {
        "genre": F.lit(top_genre[1]),
        "genre_films": F.lit(-top_genre[0]),
        "weight": F.lit(None),
    }
    fallback = films_to_score.withColumn(
        "effects",
        F.array(
            F.struct(*[value.alias(name) for name, value in fallback_fields.items()])
        ),
    )
    # Repartition by film before exploding the effects, and bound the number of scores per task.
    num_partitions = bounded_task_count(
        films.sparkSession,
        films_to_score.count() * min(priors.count(), _DEFAULT_CANDIDATES),
    )
    scores = (
        feature_effects.unionByName(fallback, allowMissingColumns=True)
        .repartition(num_partitions, "movie_id")
        .select("movie_id", "has_genre", F.inline("effects"))
        .groupBy("movie_id", "has_genre", "genre")
        .agg(
            (
                to_fixed_point(F.log(F.max("genre_films")))
                + F.zeroifnull(F.sum("weight"))
            ).alias("score")
        )
    )
    best_genre = F.min(F.struct(-F.col("score"), "genre"))["genre"]
    return scores.groupBy("movie_id", "has_genre").agg(
        best_genre.alias("suggested_genre")
    )
