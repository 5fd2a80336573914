"""Run end-to-end jobs on a directory of tables in a temporary database, returning the output or a report on it."""

from contextlib import suppress
from datetime import timedelta
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.analytics.genres import aggregate_star_by_genre_and_year
from reelmart.operators.joins import distinct_keys, union_all
from reelmart.operators.merging import new_members
from reelmart.plans import refresh
from reelmart.plans.build import (
    FACT,
    PARTITION_KEYS,
    REFRESH_INPUTS,
    STAR_TABLES,
    BuildState,
    build_from_csv,
    build_from_tables,
    build_star,
    write_staging,
)
from reelmart.plans.dashboard import publish_dashboard
from reelmart.quality.checks import fact_key_coverage
from reelmart.quality.reconciliation import staged_row_outcomes
from reelmart.quality.rules import profile_columns
from reelmart.session import run_concurrently
from reelmart.sources.catalogue import Catalogue, Deliveries
from reelmart.sources.loading import OnBadLine
from reelmart.sources.queries import restore_csv_source
from reelmart.sources.schemas import (
    GENRES,
    MOVIES,
    NAMES,
    RATINGS,
    STAGING_TABLES,
    TableSpec,
)
from reelmart.star import changes, dimensions
from reelmart.star.fact import ratings_fact
from reelmart.storage import files
from reelmart.storage.scratch import materialize, scratch_folder
from reelmart.storage.warehouse import Warehouse


def build_temporary_star(spark: SparkSession, data_dir: str, **options) -> Warehouse:
    return build_from_tables(
        Catalogue.read(spark, data_dir), Warehouse.temporary(spark), **options
    )


def build_star_from_archive(spark: SparkSession, data_dir: str, **options) -> Warehouse:
    csv_dir = restore_csv_source(spark, data_dir).folder
    database = files.unique_name("reelmart")
    location = scratch_folder(spark, "warehouse")
    return build_from_csv(
        spark, csv_dir, database, location, allow_missing=True, **options
    )


def describe_star(warehouse: Warehouse) -> DataFrame:
    """Return row, null and distinct counts for every column in the star schema."""
    return profile_columns({name: warehouse.read(name) for name in STAR_TABLES}).drop(
        "token_count", "max_length"
    )


def etl_csv_to_star(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the star schema from the archived CSV uploads and return the fact table."""
    return build_star_from_archive(
        spark, data_dir, on_bad_line=OnBadLine.FAIL if strict else OnBadLine.QUARANTINE
    ).read(FACT)


def star_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and profile every column of its tables."""
    return describe_star(build_temporary_star(spark, data_dir))


def reconcile_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and reconcile it with staging, showing which rows dropping staging would lose and why."""
    return staged_row_outcomes(
        Catalogue.read(spark, data_dir), build_temporary_star(spark, data_dir).read
    )


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run separate staging and build jobs twice, clean up, and count the rows remaining in each table's files.

    Cleanup is allowed to delete the jobs' output because they all belong to the same application run.
    """
    catalogue = Catalogue.read(spark, data_dir)
    database = Warehouse.temporary(spark).database
    for overwrite in (False, True):
        staging_warehouse = Warehouse(spark, database)
        staging_warehouse.publish(write_staging(catalogue, staging_warehouse))
        build_star(Warehouse(spark, database), overwrite=overwrite)
    cleaned_warehouse = Warehouse(spark, database)
    cleaned_warehouse.clean_up(timedelta(0))
    latest_tables = staging_warehouse.tables | cleaned_warehouse.tables

    def get_storage_stats(table_name: str) -> DataFrame:
        versions_glob = f"{cleaned_warehouse.location}/{table_name}_*"
        stored_df = (
            spark.read.parquet(versions_glob)
            if files.exists(spark, versions_glob)
            else spark.range(0)
        )
        return stored_df.select(
            F.lit(table_name).alias("table_name"),
            F.lit(latest_tables[table_name].row_count).cast("long").alias("row_count"),
            F.lit(spark.catalog.tableExists(f"{database}.{table_name}")).alias(
                "is_readable"
            ),
            F.count("*").alias("rows_in_storage"),
        )

    return union_all(
        map(
            get_storage_stats, [*[table.name for table in STAGING_TABLES], *STAR_TABLES]
        )
    )


def etl_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: str = "dim_roles"
) -> DataFrame:
    """Simulate a failure before `stop_at` is committed, resume the build, and report which run wrote each table."""

    def interrupt_build(table_name: str, _df: DataFrame) -> None:
        if table_name == stop_at:
            raise InterruptedError(table_name)

    catalogue = Catalogue.read(spark, data_dir)
    interrupted_warehouse = Warehouse.temporary(spark)
    with suppress(InterruptedError):
        build_from_tables(
            catalogue, interrupted_warehouse, resume=True, audit=interrupt_build
        )
    warehouse = build_from_tables(
        catalogue, Warehouse(spark, interrupted_warehouse.database), resume=True
    )
    return union_all(
        warehouse.read(table_name).select(
            F.lit(table_name).alias("table_name"),
            F.lit(run_number).cast("long").alias("written_in_run"),
            F.count("*").alias("row_count"),
        )
        for table_name, run_number in BuildState.of(warehouse).written_in_run.items()
    )


def dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and publish the data for all five dashboard charts."""
    return publish_dashboard(build_temporary_star(spark, data_dir))


def check_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and check the fact table's five foreign keys against the stored dimensions."""
    warehouse = build_temporary_star(spark, data_dir)
    return fact_key_coverage(warehouse.read(FACT), warehouse.read)


def star_genre_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and aggregate by genre and year, showing how fan-out skews the unweighted mean rating."""
    warehouse = build_temporary_star(spark, data_dir)
    return aggregate_star_by_genre_and_year(
        warehouse.read(FACT), warehouse.read("dim_genres"), warehouse.read("dim_date")
    )


def star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, apply the deliveries and count the rows added to and removed from each table."""
    return refresh.refresh_star(
        build_temporary_star(spark, data_dir, refreshable=True),
        Deliveries.read(spark, data_dir),
    )


def refresh_fact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and refresh it from the deliveries; unchanged rows keep their surrogate keys."""
    catalogue = Catalogue.read(spark, data_dir)
    deliveries = Deliveries.read(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    genres_df = dimensions.genre_lookup(catalogue.genres)
    save_fact = partial(warehouse.save, FACT, part_key=PARTITION_KEYS[FACT])
    merged_catalogue = changes.catalogue_after_deliveries(catalogue, deliveries)
    results = run_concurrently(
        spark,
        {
            FACT: lambda: save_fact(
                ratings_fact(catalogue, genres_df, with_source=True)
            ),
            "genres": lambda: materialize(
                genres_df.union(
                    changes.new_genres(genres_df, deliveries.links(GENRES))
                ),
                "genres",
            ),
            "touched": lambda: changes.touched_films(catalogue, deliveries),
            # Materialize movies and ratings: merging them requires shuffles, and the refresh reads them several times.
            MOVIES: lambda: materialize(
                merged_catalogue.movies.select("id", "date_published"), "films"
            ),
            RATINGS: lambda: materialize(
                merged_catalogue.ratings.select("movie_id", "avg_rating"), "ratings"
            ),
        },
    )
    max_existing_key = warehouse.tables[FACT].row_count
    current_catalogue = Catalogue(
        lambda table: results[table] if table in results else merged_catalogue[table]
    )
    warehouse.publish(
        {
            FACT: refresh.write_fact(
                warehouse, current_catalogue, results["genres"], results["touched"]
            )
        }
    )
    return warehouse.read(FACT).withColumn(
        "is_new", F.col("rating_id") > max_existing_key
    )


def _insert_members(
    table_name: str,
    dimension_df: DataFrame,
    get_new_rows: changes.NewRows,
    incoming_df: DataFrame,
) -> DataFrame:
    """Write a dimension and append its new members, flagging rows outside the snapshot's first folder as new."""
    warehouse = Warehouse.temporary(dimension_df.sparkSession)
    warehouse.save(table_name, dimension_df)
    warehouse.publish(
        {
            table_name: refresh.write_new_members(
                warehouse, table_name, get_new_rows, incoming_df
            )
        }
    )
    initial_folder = PurePosixPath(warehouse.snapshot(table_name).folders[0]).name
    return warehouse.read(table_name).withColumn(
        "is_new", ~F.col("_metadata.file_path").contains(initial_folder)
    )


def refresh_dim_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie dimension and insert new movies from the deliveries; existing rows are never updated."""
    dimension_df = dimensions.movie_dimension(Catalogue.read(spark, data_dir).movies)
    return _insert_members(
        "dim_movies",
        dimension_df,
        changes.new_movies,
        Deliveries.read(spark, data_dir).movies,
    )


def refresh_dim_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre dimension and insert new genres from the deliveries with new surrogate keys."""
    dimension_df = dimensions.genre_dimension(Catalogue.read(spark, data_dir).genres)
    return _insert_members(
        "dim_genres",
        dimension_df,
        changes.new_genres,
        Deliveries.read(spark, data_dir).links(GENRES),
    )


def refresh_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and insert new release dates from the deliveries."""
    dimension_df = dimensions.date_dimension(Catalogue.read(spark, data_dir).movies)
    return _insert_members(
        "dim_date",
        dimension_df,
        changes.new_dates,
        Deliveries.read(spark, data_dir).movies,
    )


def _refresh_person_dimension(
    spark: SparkSession, data_dir: str, dimension: changes.PersonDimension
) -> DataFrame:
    catalogue = Catalogue.read(spark, data_dir)
    deliveries = Deliveries.read(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dimension_df = dimension.build(catalogue.names, catalogue[dimension.credits])
    previous_df = warehouse.save(
        dimension.name, dimension_df, part_key=PARTITION_KEYS[dimension.name]
    )
    current_catalogue = changes.catalogue_after_deliveries(catalogue, deliveries)
    warehouse.publish(
        {
            dimension.name: refresh.write_people(
                warehouse, dimension, current_catalogue, deliveries
            )
        }
    )
    return dimension.with_change_type(warehouse.read(dimension.name), previous_df)


def refresh_dim_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the director dimension, apply the deliveries as SCD Type 1 changes and label each row's change type."""
    return _refresh_person_dimension(spark, data_dir, changes.DIRECTORS)


def refresh_dim_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the role dimension, apply the deliveries as SCD Type 1 changes and label each row's change type."""
    return _refresh_person_dimension(spark, data_dir, changes.ROLES)


def _upsert(table: TableSpec, staged_df: DataFrame, updates: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(staged_df.sparkSession)
    table_name = REFRESH_INPUTS[table]
    warehouse.save(
        table_name,
        changes.with_null_version(staged_df.distinct()),
        part_key=table.key[0],
    )
    warehouse.publish(
        {table_name: refresh.write_latest_changes(warehouse, table, updates)}
    )
    return warehouse.read(table_name).drop("changed_at")


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings and upsert the latest delivered totals for each movie."""
    return _upsert(
        RATINGS,
        Catalogue.read(spark, data_dir).ratings,
        Deliveries.read(spark, data_dir).ratings,
    )


def refresh_studios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct production companies and insert new ones from the deliveries."""
    existing_df = distinct_keys(
        Catalogue.read(spark, data_dir).movies, "production_company"
    )
    incoming_df = distinct_keys(
        Deliveries.read(spark, data_dir).movies, "production_company"
    )
    return _insert_members(
        "studios",
        existing_df,
        partial(new_members, key="production_company"),
        incoming_df,
    )


def refresh_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all people, including those without credits, and upsert the latest delivered change for each person."""
    people_df = Catalogue.read(spark, data_dir).names.select(
        "id", *dimensions.PERSON_ATTRIBUTES
    )
    return _upsert(NAMES, people_df, Deliveries.read(spark, data_dir).names)
