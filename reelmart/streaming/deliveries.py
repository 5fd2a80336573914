"""Streaming jobs that maintain tables from change records, delivered as Parquet files in one folder per feed.

Records may be duplicated or arrive arbitrarily late, so no stream uses a watermark. Restarting a job on
the same warehouse resumes it from its checkpoint.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.analytics import facts
from reelmart.functions.measures import safe_divide
from reelmart.operators.joins import distinct_keys, skew_join
from reelmart.operators.merging import last_per_key, overwrite_members
from reelmart.operators.numbering import number_rows
from reelmart.sources.catalogue import SCHEMAS, Catalogue
from reelmart.star import changes
from reelmart.star.dimensions import director_dimension, movie_dimension
from reelmart.storage.parquet import Snapshot
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming.sink import Pace, publish_batches

LIVE_MOVIES = "live_dim_movies"
COUNTRY_COUNTS = "live_country_counts"
LIVE_DIRECTORS = "live_dim_directors"
LIVE_RATINGS = "live_ratings"
GENRE_ACTIVITY = "live_genre_activity"
EARLY_RATINGS = "live_early_ratings"

EARLY_RATING_WINDOW_DAYS = 7


def _read_delivery_stream(
    warehouse: Warehouse, feed_name: str, folder: str, pace: Pace
) -> DataFrame:
    return pace.reader(warehouse.spark).schema(SCHEMAS[feed_name]).parquet(folder)


def _read_deduplicated_changes(
    warehouse: Warehouse, feed_name: str, folder: str, pace: Pace
) -> DataFrame:
    return _read_delivery_stream(warehouse, feed_name, folder, pace).dropDuplicates(
        ["update_id"]
    )


def _merge_totals(
    warehouse: Warehouse, table_name: str, increments_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Combine `increments_df` with any stored totals, summing each non-key column by `keys`."""
    if table_name in warehouse.tables:
        increments_df = increments_df.unionByName(
            warehouse.read(table_name).select(increments_df.columns)
        )
    sum_exprs = [
        F.sum(column).cast(dtype).alias(column)
        for column, dtype in increments_df.dtypes
        if column not in keys
    ]
    return increments_df.groupBy(keys).agg(*sum_exprs)


def follow_countries(
    warehouse: Warehouse, movies: DataFrame, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain an insert-only movie dimension and its counts per country. Files must arrive in delivery order."""

    def append_movies_and_update_counts(
        new_snapshot: Snapshot, is_incremental: bool
    ) -> dict[str, Snapshot]:
        count_columns = {
            "movie_count": F.lit(1).cast("long"),
            "added_count": F.lit(is_incremental).cast("long"),
        }
        increments_df = (
            new_snapshot.read(warehouse.spark)
            .select("country")
            .withColumns(count_columns)
        )
        counts_df = _merge_totals(warehouse, COUNTRY_COUNTS, increments_df, ["country"])
        return {
            LIVE_MOVIES: warehouse.appended(LIVE_MOVIES, new_snapshot),
            COUNTRY_COUNTS: warehouse.write(COUNTRY_COUNTS, counts_df),
        }

    def write_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        new_movies_df = changes.new_movies(warehouse.read(LIVE_MOVIES), batch_df)
        return append_movies_and_update_counts(
            warehouse.write(LIVE_MOVIES, new_movies_df), is_incremental=True
        )

    if LIVE_MOVIES not in warehouse.tables:
        warehouse.publish(
            append_movies_and_update_counts(
                warehouse.write(LIVE_MOVIES, movie_dimension(movies)),
                is_incremental=False,
            )
        )
    updates_df = _read_delivery_stream(warehouse, "movie_updates", folder, pace)
    return publish_batches(updates_df, warehouse, COUNTRY_COUNTS, write_batch, pace)


def country_ranking(warehouse: Warehouse) -> DataFrame:
    """Return the current counts from `follow_countries`, with each country's rank in `place`."""
    counts_df = warehouse.read(COUNTRY_COUNTS)
    ranked_df = number_rows(
        counts_df, [F.desc("movie_count"), F.asc_nulls_last("country")], "place"
    )
    return ranked_df.select(*counts_df.columns, "place")


def follow_directors(
    warehouse: Warehouse, catalogue: Catalogue, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain the director dimension. Rows are versioned, so a late-arriving change never overwrites a newer one."""
    director_ids_table = "live_director_ids"

    def write_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        latest_df = last_per_key(
            batch_df.withColumnRenamed("id", "director_id"),
            "director_id",
            changes.CHANGE_ORDER,
        )
        director_updates_df = materialize(
            latest_df.join(
                warehouse.read(director_ids_table), "director_id", "left_semi"
            ),
            "batch",
        )
        merge = partial(
            changes.with_latest_changes, updates=director_updates_df, key="director_id"
        )
        return {
            LIVE_DIRECTORS: warehouse.rewritten(
                LIVE_DIRECTORS, director_updates_df.select("director_id"), merge
            )
        }

    if LIVE_DIRECTORS not in warehouse.tables:
        directors_df = changes.with_null_version(
            director_dimension(catalogue.names, catalogue.directing)
        )
        initial_snapshots = {
            LIVE_DIRECTORS: warehouse.write(
                LIVE_DIRECTORS, directors_df, part_key="director_id"
            ),
            director_ids_table: warehouse.write(
                director_ids_table,
                distinct_keys(catalogue.directing, "name_id", "director_id"),
            ),
        }
        warehouse.publish(initial_snapshots)
    updates_df = _read_delivery_stream(warehouse, "name_updates", folder, pace)
    return publish_batches(updates_df, warehouse, LIVE_DIRECTORS, write_batch, pace)


def follow_ratings(
    warehouse: Warehouse, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain each movie's latest rating totals, vote gain since its first update, and update count."""
    updates_df = _read_deduplicated_changes(
        warehouse, "rating_updates", folder, pace
    ).filter(F.col("movie_id").isNotNull())
    update_struct = F.struct(*changes.CHANGE_ORDER, "avg_rating", "total_votes")
    aggregated_df = updates_df.groupBy("movie_id").agg(
        F.min(update_struct).alias("first"),
        F.max(update_struct).alias("last"),
        F.count("*").alias("update_count"),
    )
    vote_gain = (F.col("last.total_votes") - F.col("first.total_votes")).alias(
        "vote_gain"
    )
    ratings_df = aggregated_df.select(
        "movie_id", "last.*", vote_gain, "update_count"
    ).drop("update_id")

    def write_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        if LIVE_RATINGS not in warehouse.tables:
            return {
                LIVE_RATINGS: warehouse.write(
                    LIVE_RATINGS, batch_df, part_key="movie_id"
                )
            }
        batch_df = materialize(batch_df, "batch")
        upsert = partial(overwrite_members, incoming=batch_df, keys=["movie_id"])
        return {
            LIVE_RATINGS: warehouse.rewritten(
                LIVE_RATINGS, batch_df.select("movie_id"), upsert
            )
        }

    return publish_batches(
        ratings_df, warehouse, LIVE_RATINGS, write_batch, pace, output_mode="update"
    )


def follow_genre_activity(
    warehouse: Warehouse, genres: DataFrame, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Aggregate rating updates by genre and event date. Late-arriving updates correct the totals for their event date."""

    def write_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        change_date = F.to_date("changed_at")
        daily_movie_stats_df = batch_df.groupBy(
            "movie_id", change_date.alias("change_date")
        ).agg(
            F.count("*").alias("update_count"),
            F.count_if(F.datediff("delivered_on", change_date) > 1).alias("late_count"),
            F.count(facts.valid_rating()).alias("rated_count"),
            F.sum(facts.valid_rating().cast("decimal(18,1)")).alias("rating_sum"),
        )
        daily_movie_stats_df = materialize(daily_movie_stats_df, "batch")
        movie_genres_df = facts.film_genres(
            skew_join(
                genres,
                distinct_keys(daily_movie_stats_df, "movie_id"),
                "movie_id",
                "left_semi",
            )
        )
        increments_df = skew_join(
            daily_movie_stats_df, movie_genres_df, "movie_id", "left"
        ).drop("movie_id")
        totals_df = _merge_totals(
            warehouse, GENRE_ACTIVITY, increments_df, ["change_date", "genre"]
        )
        activity_df = totals_df.withColumn(
            "mean_rating", safe_divide("rating_sum", "rated_count")
        )
        return {GENRE_ACTIVITY: warehouse.write(GENRE_ACTIVITY, activity_df)}

    updates_df = _read_deduplicated_changes(warehouse, "rating_updates", folder, pace)
    return publish_batches(updates_df, warehouse, GENRE_ACTIVITY, write_batch, pace)


def _time_bucket(timestamp_column: str) -> Column:
    return F.floor(F.unix_date(F.to_date(timestamp_column)) / EARLY_RATING_WINDOW_DAYS)


def follow_early_ratings(
    warehouse: Warehouse,
    movie_folder: str,
    rating_folder: str,
    pace: Pace = Pace(),
    salts: int = 4,
) -> StreamingQuery:
    """Record each rating made within a week after a change to its movie, regardless of arrival order.

    The stream-stream join key is movie, week and salt, which spreads a movie's ratings over `salts` tasks per week
    to reduce skew. Each movie change is replicated to every (week, salt) bucket that could contain a match.
    """
    movies_df = (
        _read_deduplicated_changes(warehouse, "movie_updates", movie_folder, pace)
        .withColumnsRenamed(
            {
                "id": "movie_id",
                "update_id": "movie_update_id",
                "changed_at": "announced_at",
            }
        )
        .withColumn(
            "period",
            F.explode(
                F.array(_time_bucket("announced_at"), _time_bucket("announced_at") + 1)
            ),
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    ratings_df = _read_deduplicated_changes(
        warehouse, "rating_updates", rating_folder, pace
    ).withColumns(
        {
            "period": _time_bucket("changed_at"),
            "salt": F.pmod(F.hash("update_id"), salts),
        }
    )
    delay = F.col("changed_at") - F.col("announced_at")
    early_ratings_df = (
        movies_df.join(ratings_df, ["movie_id", "period", "salt"])
        .filter(
            (F.col("changed_at") >= F.col("announced_at"))
            & (delay < F.make_dt_interval(F.lit(EARLY_RATING_WINDOW_DAYS)))
        )
        .select(
            "movie_update_id",
            F.col("update_id").alias("rating_update_id"),
            "movie_id",
            "avg_rating",
            delay.cast("long").alias("delay_seconds"),
        )
    )

    def write_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        return {
            EARLY_RATINGS: warehouse.appended(
                EARLY_RATINGS, warehouse.write(EARLY_RATINGS, batch_df)
            )
        }

    return publish_batches(
        early_ratings_df, warehouse, EARLY_RATINGS, write_batch, pace
    )
