"""Director segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.functions.measures import exact_mean
from reelmart.operators.joins import skew_join
from reelmart.sources.catalogue import Catalogue
from reelmart.storage.scratch import write_scratch

# A standard deviation this small is only floating-point error, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def segment_directors(
    catalogue: Catalogue, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each director with a rated film to a `segment` by film count, mean rating and vote count."""
    rated_credits = skew_join(
        facts.credits(catalogue.directing),
        facts.rated_films(catalogue.ratings),
        "movie_id",
    )
    snapshot = write_scratch(
        rated_credits.groupBy(F.col("name_id").alias("director_id")).agg(
            F.count("*").alias("rated_count"),
            exact_mean("rating").alias("mean_rating"),
            F.avg(F.log1p(F.greatest("total_votes", F.lit(0)))).alias("mean_log_votes"),
        ),
        "directors",
    )
    directors = snapshot.read(rated_credits.sparkSession)
    if not snapshot.row_count:
        return directors.withColumn("segment", F.lit(0).cast("long"))

    features = [F.log("rated_count"), F.col("mean_rating"), F.col("mean_log_votes")]
    feature_stats = directors.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    standardised = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    vectors = directors.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(k=num_segments, seed=seed, tol=0.02, solver="row").fit(vectors)
    return model.transform(vectors).select(
        *directors.columns, F.col("prediction").cast("long").alias("segment")
    )
