"""Replay a folder's recorded uploads or deliveries through a streaming job and return the resulting table.

The history is replayed in several increments (waves), in arrival order. The job starts for each wave and stops once
it has caught up, as it would under a scheduler, so every wave after the first also restarts from the checkpoint.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.joins import union_all
from reelmart.operators.numbering import number_rows
from reelmart.plans.build import build_from_csv, build_star
from reelmart.plans.queries import describe_star
from reelmart.sources.archive import restore_uploads
from reelmart.sources.catalogue import Catalogue, read_table
from reelmart.sources.loading import is_streamed
from reelmart.storage.scratch import scratch_folder, write_scratch
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming import deliveries, uploads
from reelmart.streaming.sink import Pace

WAVES = 3


def _wave_filters(
    tables: Mapping[str, DataFrame], arrival_column: Column, num_waves: int
) -> list[Column]:
    """Return filter predicates that split the values of `arrival_column` into consecutive ranges."""
    arrivals_df = union_all(
        df.select(arrival_column.alias("arrival")) for df in tables.values()
    )
    min_arrival, max_arrival = arrivals_df.agg(
        F.zeroifnull(F.min("arrival")), F.zeroifnull(F.max("arrival"))
    ).first()
    bounds = [
        min_arrival + (max_arrival - min_arrival + 1) * i // num_waves
        for i in range(num_waves + 1)
    ]
    return [
        arrival_column.between(start, end - 1)
        for start, end in zip(bounds, bounds[1:])
        if start < end
    ]


def _replay_deliveries(
    spark: SparkSession,
    data_dir: str,
    feed_names: list[str],
    num_waves: int,
    start_stream: Callable[..., StreamingQuery],
    *static_inputs,
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    history_by_folder = {
        scratch_folder(spark, feed_name): read_table(spark, data_dir, feed_name)
        for feed_name in feed_names
    }
    config = Pace(state_partitions=spark.sparkContext.defaultParallelism)
    for wave_filter in _wave_filters(
        history_by_folder, F.unix_date("delivered_on"), num_waves
    ):
        for folder, df in history_by_folder.items():
            df.filter(wave_filter).write.mode("append").parquet(folder)
        start_stream(
            warehouse, *static_inputs, *history_by_folder, config
        ).awaitTermination()
    return warehouse


def stream_csv_uploads(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Replay CSV uploads and return ingestion counts per file name."""
    warehouse = Warehouse.temporary(spark)
    folder = scratch_folder(spark, "uploads")
    archive_df = read_table(spark, data_dir, "csv_lines")
    for wave_filter in _wave_filters(
        {folder: archive_df}, F.col("upload_id"), num_waves
    ):
        restore_uploads(archive_df.filter(wave_filter), folder)
        uploads.start_upload_stream(warehouse, folder).awaitTermination()
    return uploads.get_upload_totals(warehouse)


def rebuild_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay uploads in two halves. After each, rebuild and summarize the star schema from all uploads so far."""
    database = Warehouse.temporary(spark).database
    folder = scratch_folder(spark, "uploads")
    archive_df = read_table(spark, data_dir, "csv_lines")
    ranked_uploads = write_scratch(
        number_rows(archive_df.select("upload_id").distinct(), ["upload_id"], "place"),
        "upload_order",
    )
    median_row = (
        ranked_uploads.read(spark)
        .filter(F.col("place") == (ranked_uploads.row_count + 1) // 2)
        .first()
    )
    is_first_half = F.col("upload_id") <= (median_row.upload_id if median_row else 0)
    summary_dfs = []
    for build_no, wave_filter in enumerate([is_first_half, ~is_first_half], 1):
        restore_uploads(archive_df.filter(wave_filter), folder)
        uploads.start_upload_stream(
            Warehouse(spark, database), folder
        ).awaitTermination()
        if is_streamed(warehouse := Warehouse(spark, database)):
            build_star(warehouse, overwrite=True)
        else:
            # None of the six source files has arrived yet, so the stream has created no tables and the star schema is empty.
            warehouse = build_from_csv(
                spark, folder, database, allow_missing=True, overwrite=True
            )
        summary_dfs.append(
            describe_star(warehouse).select(
                F.lit(build_no).cast("long").alias("build_no"), "*"
            )
        )
    return union_all(summary_dfs)


def stream_top_countries(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Replay movie updates and return countries ranked by movie count."""
    movies_df = Catalogue.read(spark, data_dir).movies
    warehouse = _replay_deliveries(
        spark,
        data_dir,
        ["movie_updates"],
        num_waves,
        deliveries.follow_countries,
        movies_df,
    )
    return deliveries.country_ranking(warehouse)


def stream_dim_directors(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Replay person updates and return the resulting director dimension."""
    catalogue = Catalogue.read(spark, data_dir)
    warehouse = _replay_deliveries(
        spark,
        data_dir,
        ["name_updates"],
        num_waves,
        deliveries.follow_directors,
        catalogue,
    )
    return warehouse.read(deliveries.LIVE_DIRECTORS).drop("changed_at")


def stream_current_ratings(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Replay rating updates and return each movie's latest rating and vote gain."""
    return _replay_deliveries(
        spark, data_dir, ["rating_updates"], num_waves, deliveries.follow_ratings
    ).read(deliveries.LIVE_RATINGS)


def stream_genre_daily_activity(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Replay rating updates and return daily activity per genre, counting late arrivals on their event date."""
    genres_df = Catalogue.read(spark, data_dir).genres
    warehouse = _replay_deliveries(
        spark,
        data_dir,
        ["rating_updates"],
        num_waves,
        deliveries.follow_genre_activity,
        genres_df,
    )
    return warehouse.read(deliveries.GENRE_ACTIVITY).drop("rated_count", "rating_sum")


def stream_early_ratings(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Join the movie and rating streams to find ratings made within a week after a movie's announcement or edit."""
    warehouse = _replay_deliveries(
        spark,
        data_dir,
        ["movie_updates", "rating_updates"],
        num_waves,
        deliveries.follow_early_ratings,
    )
    return warehouse.read(deliveries.EARLY_RATINGS)
