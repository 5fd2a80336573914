"""Entry points that each run one credit network analysis on a directory of staging tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.network import partners, reach, similar_films
from reelmart.sources.catalogue import Catalogue


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of people linked by shared films."""
    return reach.circles(Catalogue.read(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's degrees of separation from the most prolific director."""
    return reach.compute_degrees_of_separation(Catalogue.read(spark, data_dir))


def people_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's PageRank centrality in the credit network."""
    return reach.compute_influence(Catalogue.read(spark, data_dir))


def frequent_costars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each performer's three most frequent co-stars."""
    return partners.find_top_costars(Catalogue.read(spark, data_dir).cast)


def director_performer_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director-performer pairs with at least three shared films."""
    return partners.find_partnerships(Catalogue.read(spark, data_dir))


def similar_films_by_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of films whose credits largely overlap."""
    return similar_films.find_similar_teams(Catalogue.read(spark, data_dir))
