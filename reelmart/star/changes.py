"""Apply deliveries to the star schema incrementally.

Films, genres and dates are insert-only (SCD Type 0), so their functions return only the new
members. People and ratings are overwritten without history (SCD Type 1), keeping the latest change
regardless of arrival order.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.grouping import frequent_keys, join_by_hash
from reelmart.operators.joins import (
    flag_matches,
    distinct_keys,
    null_safe_join,
    skew_join,
    union_all,
)
from reelmart.operators.merging import (
    first_per_key,
    new_members,
    overwrite_members,
    upsert_latest,
)
from reelmart.operators.numbering import (
    ascending,
    sort_into_partitions,
    number_sorted_rows,
    number_rows,
)
from reelmart.operators.products import BLOCK_ROWS
from reelmart.session import bounded_task_count
from reelmart.sources.catalogue import BRIDGES, Catalogue, Deliveries
from reelmart.sources.schemas import CAST, DIRECTING, MOVIES, NAMES, TableSpec
from reelmart.star.dimensions import (
    FILM_ATTRIBUTES,
    date_dimension,
    director_dimension,
    role_dimension,
)
from reelmart.star.fact import FACT_IDENTITY, SOURCE_MOVIE, fact_rows_for_films
from reelmart.storage.scratch import as_lookup_table, materialize, write_scratch

# Sort keys for event order (when the source made a change) and arrival order (when it was delivered).
CHANGE_ORDER = ["changed_at", "update_id"]
DELIVERY_ORDER = ["delivered_on", "update_id"]

# Takes a stored insert-only dimension and delivered rows, and returns the members to insert.
NewRows = Callable[[DataFrame, DataFrame], DataFrame]


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns to staged rows, so that they sort before any delivered change."""
    return df.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("long"),
        }
    )


def with_latest_changes(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert a delivery into versioned people or ratings. Newer values overwrite stored ones, even when null."""
    return upsert_latest(stored, updates, key, CHANGE_ORDER)


def get_max_key(df: DataFrame, key: str) -> int:
    return df.agg(F.max(key)).first()[0] or 0


def new_movies(dim_movies: DataFrame, movie_updates: DataFrame) -> DataFrame:
    """Return the first delivered version of each film missing from the dimension."""
    missing = new_members(
        dim_movies, movie_updates.withColumnRenamed("id", "movie_id"), "movie_id"
    )
    return first_per_key(missing, "movie_id", DELIVERY_ORDER).select(
        "movie_id", *FILM_ATTRIBUTES
    )


def new_genres(dim_genres: DataFrame, genre_links: DataFrame) -> DataFrame:
    """Return genres missing from the dimension, numbered after its maximum key so that existing keys stay stable."""
    missing = new_members(dim_genres, distinct_keys(genre_links, "genre"), "genre")
    return number_rows(
        missing,
        ascending("genre"),
        "genre_id",
        after=get_max_key(dim_genres, "genre_id"),
    )


def new_dates(dim_date: DataFrame, movie_updates: DataFrame) -> DataFrame:
    """Return delivered release dates missing from the dimension, even from updates that the film dimension ignores."""
    return new_members(dim_date, date_dimension(movie_updates), "date_id")


def catalogue_after_deliveries(staged: Catalogue, deliveries: Deliveries) -> Catalogue:
    """Return the staged catalogue with the deliveries applied, without persisting anything."""

    def apply_deliveries(table: TableSpec) -> DataFrame:
        if table == MOVIES:
            inserts = new_movies(
                staged.movies.withColumnRenamed("id", "movie_id"), deliveries.movies
            )
            return staged.movies.unionByName(
                inserts.withColumnRenamed("movie_id", "id")
            )
        if table in BRIDGES:
            return staged[table].unionByName(deliveries.links(table))
        updates = deliveries.names if table == NAMES else deliveries.ratings
        return with_latest_changes(
            with_null_version(staged[table]), updates, table.key[0]
        )

    return Catalogue(apply_deliveries)


@dataclass(frozen=True)
class PersonDimension:
    """An SCD Type 1 dimension of people, with the credits table that determines membership and its key columns."""

    name: str
    credits: TableSpec
    build: Callable[[DataFrame, DataFrame], DataFrame]
    keys: tuple[str, ...]

    def affected(self, deliveries: Deliveries) -> DataFrame:
        """Return the ids of updated or newly credited people, using the dimension's id column name."""
        person_ids = deliveries.names.select("id").union(
            deliveries.links(self.credits).select("name_id")
        )
        return distinct_keys(person_ids, "id", self.keys[0])

    def refreshed(
        self, stored: DataFrame, current: Catalogue, affected: DataFrame
    ) -> DataFrame:
        """Return the stored dimension rows with the `affected` people rebuilt from the `current` catalogue."""
        people = skew_join(current.names, affected.toDF("id"), "id", "left_semi")
        credits = skew_join(
            current[self.credits], affected.toDF("name_id"), "name_id", "left_semi"
        )
        return overwrite_members(
            stored, materialize(self.build(people, credits), "members"), self.keys
        )

    def with_change_type(self, after: DataFrame, before: DataFrame) -> DataFrame:
        """Label each row of the refreshed dimension as `inserted`, `updated` or `unchanged`."""
        existing_keys = (
            before.select(*self.keys).distinct().withColumn("_known", F.lit(True))
        )
        joined = null_safe_join(
            after, before.withColumn("_same", F.lit(True)), after.columns, "left"
        )
        joined = null_safe_join(joined, existing_keys, self.keys, "left")
        change_type = (
            F.when(F.col("_same"), "unchanged")
            .when(F.col("_known"), "updated")
            .otherwise("inserted")
        )
        return joined.select(*after.columns, change_type.alias("change_type"))


DIRECTORS = PersonDimension(
    "dim_directors", DIRECTING, director_dimension, ("director_id",)
)
ROLES = PersonDimension("dim_roles", CAST, role_dimension, ("role_id", "role_name"))


def touched_films(before: Catalogue, deliveries: Deliveries) -> DataFrame:
    """Return films whose fact rows may change: those in the delivery and those crediting a late-arriving person."""
    late_people = new_members(
        before.names, distinct_keys(deliveries.names, "id"), "id"
    ).toDF("name_id")
    late_people = as_lookup_table(
        late_people.sparkSession, write_scratch(late_people, "late_people")
    )
    credits = before.directing.unionByName(before.cast.select("movie_id", "name_id"))
    sources = [
        deliveries.movies.withColumnRenamed("id", "movie_id"),
        deliveries.ratings,
        *[deliveries.links(table) for table in BRIDGES],
        skew_join(credits, late_people, "name_id", "left_semi"),
    ]
    return materialize(
        distinct_keys(union_all(df.select("movie_id") for df in sources), "movie_id"),
        "touched",
    )


def _with_shards(
    df: DataFrame, skewed_keys: DataFrame, touched: DataFrame
) -> DataFrame:
    """Assign a separate `_shard` to each fact key combination of a skewed film, preserving the fact's sort order.

    Sharding separates these rows from their film's marker row, so `_touched` is set on each of them here.
    """
    films = write_scratch(
        join_by_hash(touched, [SOURCE_MOVIE], skewed_keys, "left_semi"), "crowded_films"
    )
    flagged = flag_matches(df, as_lookup_table(df.sparkSession, films), "_told")
    shard_key = F.struct(
        *[
            expr
            for name in FACT_IDENTITY[1:]
            for expr in (F.col(name).isNull(), F.col(name))
        ]
    )
    columns = {
        "_shard": F.when(F.col("_rows").isNotNull(), shard_key),
        "_touched": F.col("_touched") | F.col("_told"),
    }
    return (
        join_by_hash(flagged, [SOURCE_MOVIE], skewed_keys, "left")
        .withColumns(columns)
        .drop("_rows", "_told")
    )


def refreshed_fact(
    fact: DataFrame,
    current: Catalogue,
    dim_genres: DataFrame,
    touched: DataFrame,
    last_key: int,
) -> DataFrame:
    """Return the fact rows with those of the `touched` films recomputed from the `current` catalogue.

    Rows that still exist keep their `rating_id`, stale rows are dropped and new rows are numbered after `last_key`.
    Rows of other films pass through unchanged.
    """
    touched = touched.toDF(SOURCE_MOVIE)
    derived = fact_rows_for_films(touched, current, dim_genres).withColumn(
        "_derived", F.lit(True)
    )
    # A marker row per touched film invalidates its stored rows even if no rows are derived for it.
    incoming = union_all([derived, touched]).withColumn("_touched", F.lit(True))
    combined = union_all([fact.withColumn("_touched", F.lit(False)), incoming])
    partition_keys = [SOURCE_MOVIE]
    row_count = combined.count()
    skewed_keys = frequent_keys(combined, partition_keys, BLOCK_ROWS, row_count)
    if skewed_keys is not None:
        combined = _with_shards(combined, skewed_keys, touched)
        partition_keys = [SOURCE_MOVIE, "_shard"]

    window = Window.partitionBy(*partition_keys).orderBy(*ascending(*FACT_IDENTITY[1:]))
    partition_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    # With range partitioning, a single shuffle is enough to find the touched rows, match them and sort the new ones.
    num_partitions = bounded_task_count(fact.sparkSession, row_count)
    matched = combined.repartitionByRange(
        num_partitions, *ascending(*partition_keys)
    ).withColumns(
        {
            "_touched": F.max("_touched").over(partition_window),
            "_key": F.max("rating_id").over(peer_window),
        }
    )
    sort_keys = [*partition_keys, *FACT_IDENTITY[1:]]
    retained = matched.filter(F.col("_derived") | ~F.col("_touched")).select(
        *sort_keys, F.col("_key").alias("rating_id")
    )
    retained = sort_into_partitions(retained, ascending(*sort_keys))
    is_new = F.col("rating_id").isNull()
    new_rows = number_sorted_rows(
        retained.filter(is_new).drop("rating_id"), "rating_id", last_key
    )
    return union_all([retained.filter(~is_new), new_rows]).select(fact.columns)


def discarded_film_changes(movies: DataFrame, movie_updates: DataFrame) -> DataFrame:
    """Return delivered values that match none of their film's staged rows. Insert-only refreshes never apply them."""

    def unpivot_attributes(df: DataFrame, *ids: str) -> DataFrame:
        values = [F.col(name).cast("string") for name in FILM_ATTRIBUTES]
        return (
            df.select(*ids, *values)
            .unpivot(list(ids), FILM_ATTRIBUTES, "column_name", "incoming_value")
            .distinct()
        )

    matched_updates = skew_join(
        movie_updates, distinct_keys(movies, "id"), "id", "left_semi"
    )
    staged = unpivot_attributes(
        skew_join(movies, distinct_keys(movie_updates, "id"), "id", "left_semi"), "id"
    )
    discarded = null_safe_join(
        unpivot_attributes(matched_updates, "update_id", "id"),
        staged,
        staged.columns,
        "left_anti",
    )
    return discarded.withColumnRenamed("id", "movie_id")
