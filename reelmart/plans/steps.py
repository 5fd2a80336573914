"""Run individual warehouse steps on staging data in a temporary database, returning the results SQL users see."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.analytics.facts import film_ratings
from reelmart.operators.joins import union_all
from reelmart.plans.build import write_staging
from reelmart.plans.queries import build_star_from_archive
from reelmart.sources.catalogue import Catalogue
from reelmart.sources.schemas import MOVIES, RATINGS, STAGING_TABLES
from reelmart.star.dimensions import date_dimension
from reelmart.storage.warehouse import Warehouse


def table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each table the Spark catalog lists for the database, which must not be empty."""
    spark = warehouse.spark
    return union_all(
        spark.table(f"{warehouse.database}.{table.name}").select(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in spark.catalog.listTables(warehouse.database)
    )


def _create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.publish(write_staging(Catalogue.read(spark, data_dir), warehouse))
    return warehouse


def tables_after_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database, stage the catalogue in it and list its tables."""
    return table_row_counts(_create_staged_warehouse(spark, data_dir))


def tables_after_dropping_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the catalogue, derive the date dimension, drop staging and list the remaining tables."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    warehouse.save("dim_date", date_dimension(warehouse.read(MOVIES.name)))
    warehouse.drop(table.name for table in STAGING_TABLES)
    return table_row_counts(warehouse)


def tables_after_csv_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build on the archived CSV uploads and list the resulting star and quarantine tables."""
    return table_row_counts(build_star_from_archive(spark, data_dir))


def restaged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ratings, then overwrite the table with exact duplicates removed."""
    warehouse = Warehouse.temporary(spark)
    staged_df = warehouse.save(RATINGS.name, Catalogue.read(spark, data_dir).ratings)
    return warehouse.save(RATINGS.name, staged_df.distinct(), overwrite=True)


def films_through_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the movies and read them back by table name through the Spark catalog."""
    warehouse = Warehouse.temporary(spark)
    warehouse.save(MOVIES.name, Catalogue.read(spark, data_dir).movies)
    return spark.table(f"{warehouse.database}.{MOVIES.name}")


def stored_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of ratings deduplicated to one row per movie."""
    return Warehouse.temporary(spark).save(
        "film_ratings", film_ratings(Catalogue.read(spark, data_dir).ratings)
    )
