"""Incrementally refresh an existing star schema from deliveries.

New snapshots are written alongside the published tables and published in one commit. Until then, readers see the
previous version, and an interrupted refresh is safe to rerun. Each `write_*` step is idempotent, handles one table
and returns its next snapshot for the caller to publish. Insert-only tables are appended to; for the other tables,
only the partitions that contain a delivered key are rewritten.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.joins import union_all
from reelmart.plans.build import (
    DIMENSIONS,
    FACT,
    REFRESH_INPUTS,
    STAR_TABLES,
    BuildState,
)
from reelmart.session import run_concurrently
from reelmart.sources.catalogue import BRIDGES, Catalogue, Deliveries
from reelmart.sources.schemas import GENRES, MOVIES, NAMES, RATINGS, TableSpec
from reelmart.star import changes
from reelmart.star.fact import SOURCE_MOVIE
from reelmart.storage.parquet import Snapshot
from reelmart.storage.scratch import materialize, scratch_scope
from reelmart.storage.warehouse import Warehouse, WarehouseError


def write_new_members(
    warehouse: Warehouse, name: str, new_rows: changes.NewRows, delivered: DataFrame
) -> Snapshot:
    """Append the delivered rows selected by `new_rows` to an insert-only table without rewriting existing data."""
    new_snapshot = warehouse.write(name, new_rows(warehouse.read(name), delivered))
    if not new_snapshot.row_count:
        warehouse.release([new_snapshot])
    return warehouse.appended(name, new_snapshot)


def write_latest_changes(
    warehouse: Warehouse, table: TableSpec, updates: DataFrame
) -> Snapshot:
    """Upsert the latest change per key into the people or ratings table retained for refreshes."""

    def merge(existing_df: DataFrame) -> DataFrame:
        versioned_df = (
            existing_df
            if "update_id" in existing_df.columns
            else changes.with_null_version(existing_df)
        )
        return changes.with_latest_changes(versioned_df, updates, table.key[0])

    return warehouse.rewritten(
        REFRESH_INPUTS[table], updates.select(table.key[0]).dropna(), merge
    )


def write_people(
    warehouse: Warehouse,
    dimension: changes.PersonDimension,
    current: Catalogue,
    deliveries: Deliveries,
) -> Snapshot:
    """Upsert the people referenced by the deliveries into a person dimension."""
    affected_keys = materialize(dimension.affected(deliveries), "affected_people")
    return warehouse.rewritten(
        dimension.name,
        affected_keys,
        lambda df: dimension.refreshed(df, current, affected_keys),
    )


def write_fact(
    warehouse: Warehouse, current: Catalogue, dim_genres: DataFrame, touched: DataFrame
) -> Snapshot:
    """Delete stale fact rows and insert new ones for the movies in `touched`."""

    def merge(existing_df: DataFrame) -> DataFrame:
        max_key = changes.get_max_key(warehouse.read(FACT), "rating_id")
        return changes.refreshed_fact(
            existing_df, current, dim_genres, touched, max_key
        )

    return warehouse.rewritten(FACT, touched.toDF(SOURCE_MOVIE), merge)


def _read_catalogue(warehouse: Warehouse, tables: dict[str, Snapshot]) -> Catalogue:
    """Build a catalogue from warehouse snapshots, reading movies from the movie dimension."""

    def open_table(table: TableSpec) -> DataFrame:
        if table == MOVIES:
            return (
                tables["dim_movies"]
                .read(warehouse.spark)
                .withColumnRenamed("movie_id", "id")
            )
        return tables[REFRESH_INPUTS[table]].read(warehouse.spark)

    return Catalogue(open_table)


def _write_base_tables(
    warehouse: Warehouse, deliveries: Deliveries
) -> dict[str, Snapshot]:
    """Write the tables that depend only on their own existing rows and the deliveries."""
    inserts = {
        "dim_movies": (changes.new_movies, deliveries.movies),
        "dim_genres": (changes.new_genres, deliveries.links(GENRES)),
        "dim_date": (changes.new_dates, deliveries.movies),
        # Duplicate links do not affect the star schema, so skip deduplicating the large bridge tables.
        **{
            REFRESH_INPUTS[table]: (
                lambda _existing_df, links: links,
                deliveries.links(table),
            )
            for table in BRIDGES
        },
    }
    tasks = {
        name: partial(write_new_members, warehouse, name, *args)
        for name, args in inserts.items()
    }
    for table, updates in {
        NAMES: deliveries.names,
        RATINGS: deliveries.ratings,
    }.items():
        tasks[REFRESH_INPUTS[table]] = partial(
            write_latest_changes, warehouse, table, updates
        )
    return run_concurrently(warehouse.spark, tasks)


def _write_derived_tables(
    warehouse: Warehouse,
    deliveries: Deliveries,
    absorbed: dict[str, Snapshot],
    touched: DataFrame,
) -> dict[str, Snapshot]:
    """Write the person dimensions and the fact table from the snapshots returned by `_write_base_tables`."""
    current = _read_catalogue(warehouse, absorbed)
    tasks = {
        FACT: partial(
            write_fact,
            warehouse,
            current,
            absorbed["dim_genres"].read(warehouse.spark),
            touched,
        )
    }
    for dimension in (changes.DIRECTORS, changes.ROLES):
        tasks[dimension.name] = partial(
            write_people, warehouse, dimension, current, deliveries
        )
    return run_concurrently(warehouse.spark, tasks)


def _count_row_changes(
    spark: SparkSession, name: str, before: Snapshot, after: Snapshot
) -> DataFrame:
    """Count rows added and removed between snapshots. Shared directories hold identical rows and are skipped."""

    def read_unshared_rows(table: Snapshot, other: Snapshot, sign: int) -> DataFrame:
        folders = tuple(
            folder for folder in table.folders if folder not in other.folders
        )
        df = (
            replace(table, folders=folders).read(spark)
            if folders
            else table.read(spark).limit(0)
        )
        return df.withColumn("_gain", F.lit(sign))

    combined_df = read_unshared_rows(before, after, -1).unionByName(
        read_unshared_rows(after, before, 1)
    )
    net_changes_df = combined_df.groupBy(before.schema.names).agg(
        F.sum("_gain").alias("_gain")
    )
    return net_changes_df.select(
        F.lit(name).alias("table_name"),
        F.lit(before.row_count).cast("long").alias("rows_before"),
        F.lit(after.row_count).cast("long").alias("rows_after"),
        F.zeroifnull(F.sum(F.greatest("_gain", F.lit(0)))).alias("rows_added"),
        F.zeroifnull(F.sum(F.greatest(-F.col("_gain"), F.lit(0)))).alias(
            "rows_removed"
        ),
    )


def _count_fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count fact rows added and removed by key alone, since a row keeps its key if and only if it is unchanged."""
    rows_before = before.agg(F.count("*")).scalar()
    is_new = F.col("rating_id") > before.agg(F.zeroifnull(F.max("rating_id"))).scalar()
    flags_df = after.select(is_new.alias("is_new"))
    counts_df = flags_df.agg(
        F.count("*").alias("rows_after"), F.count_if("is_new").alias("rows_added")
    )
    rows_removed = rows_before + F.col("rows_added") - F.col("rows_after")
    return counts_df.select(
        F.lit(FACT).alias("table_name"),
        rows_before.alias("rows_before"),
        "*",
        rows_removed.alias("rows_removed"),
    )


def refresh_star(warehouse: Warehouse, deliveries: Deliveries) -> DataFrame:
    """Apply deliveries to a star schema that was built as `refreshable`.

    Returns a before/after comparison of each star table. It is evaluated lazily, so it costs nothing unless read.
    """
    state = BuildState.of(warehouse)
    if not (state and state.finished and state.refreshable):
        raise WarehouseError(
            f"Database {warehouse.database} holds no finished star that was built as refreshable."
        )
    spark = warehouse.spark
    before = {name: warehouse.snapshot(name) for name in STAR_TABLES}
    with scratch_scope():
        tasks = {
            "absorbed": partial(_write_base_tables, warehouse, deliveries),
            "touched": partial(
                changes.touched_films,
                _read_catalogue(warehouse, warehouse.tables),
                deliveries,
            ),
        }
        base_tables, affected_movies = run_concurrently(spark, tasks).values()
        warehouse.publish(
            base_tables
            | _write_derived_tables(warehouse, deliveries, base_tables, affected_movies)
        )
    dimension_changes = [
        _count_row_changes(spark, name, before[name], warehouse.snapshot(name))
        for name in DIMENSIONS
    ]
    return union_all(
        [
            *dimension_changes,
            _count_fact_changes(before[FACT].read(spark), warehouse.read(FACT)),
        ]
    )
