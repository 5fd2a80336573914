"""Entry points that each train one model on a directory of staging tables and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import casting, genre_suggestions, regression, segments
from reelmart.sources.catalogue import Catalogue


def predict_film_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ratings of recent films with a model trained on older films."""
    return regression.predict_ratings(Catalogue.read(spark, data_dir))


def estimate_missing_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gross revenue in dollars for recent films and films with no reported revenue."""
    return regression.predict_revenue(Catalogue.read(spark, data_dir))


def suggest_film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre for recent films and films with no genre."""
    return genre_suggestions.suggest_genres(Catalogue.read(spark, data_dir))


def director_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster directors into five segments by film count, rating and vote count."""
    return segments.segment_directors(Catalogue.read(spark, data_dir))


def recommend_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each director ten performers they have not yet worked with."""
    return casting.recommended_performers(Catalogue.read(spark, data_dir))
