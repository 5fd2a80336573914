"""Tests for streams with duplicate events, late data and crashes. Full-history results are checked against SQL."""

import gzip
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.plans.build import build_from_csv, build_star
from reelmart.sources.catalogue import SCHEMAS, Catalogue
from reelmart.sources.csv_source import CsvSource
from reelmart.sources.loading import load_uploads
from reelmart.storage.warehouse import Warehouse, WarehouseError
from reelmart.streaming import deliveries, uploads
from reelmart.streaming.sink import Pace
from tests.support import assert_rows_equal, write_tables

PACE = Pace(state_partitions=2)
# The week after this timestamp includes a daylight saving time transition in the session time zone.
START = datetime(2025, 3, 5, 2, 30)


def make_change_row(update_id: int, time_offset: timedelta, *values) -> tuple:
    return (update_id, START + time_offset, date(2025, 3, 7), *values)


def rating(update_id: int, time_offset: timedelta, votes: int = 1) -> tuple:
    return make_change_row(
        update_id, time_offset, "m1", Decimal(update_id), votes, None
    )


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends a Parquet file to a table's input directory and returns that directory."""

    def append_file(table: str, *rows: tuple) -> str:
        spark.createDataFrame(rows, SCHEMAS[table]).repartition(1).write.mode(
            "append"
        ).parquet(str(tmp_path / table))
        return str(tmp_path / table)

    return append_file


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.database)


def make_crashing_warehouse(warehouse: Warehouse, after_commit: bool) -> Warehouse:
    """Reopen the warehouse and patch it to crash just before or just after committing a batch."""
    crashing_warehouse = reopen_warehouse(warehouse)
    original_publish = crashing_warehouse.publish

    def crash(*args, **kwargs):
        if after_commit:
            original_publish(*args, **kwargs)
        raise InterruptedError

    crashing_warehouse.publish = crash
    return crashing_warehouse


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_applied_exactly_once_after_crash(
    spark, warehouse, land, after_commit
):
    genres_df = spark.createDataFrame(
        [("m1", "Noir"), ("m1", "Noir"), ("m1", None)], SCHEMAS["genres_staging"]
    )

    def run_stream(target: Warehouse, input_dir: str) -> None:
        deliveries.follow_genre_activity(
            target, genres_df, input_dir, PACE
        ).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_stream(
            make_crashing_warehouse(warehouse, after_commit),
            land("rating_updates", rating(2, timedelta(days=1))),
        )
    redelivered_and_late = [
        rating(2, timedelta(days=1)),
        rating(4, timedelta(days=1)),
        rating(11, timedelta(0)),
    ]
    run_stream(
        reopen_warehouse(warehouse), land("rating_updates", *redelivered_and_late)
    )
    assert_rows_equal(
        spark.table(f"{warehouse.database}.{deliveries.GENRE_ACTIVITY}").drop(
            "rated_count", "rating_sum"
        ),
        [(date(2025, 3, 6), "Noir", 2, 0, 3.0), (date(2025, 3, 5), "Noir", 1, 1, None)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_running_stream_counts_late_rating_without_overwriting_latest(warehouse, land):
    input_dir = land("rating_updates", rating(5, timedelta(days=400), votes=50))
    stream = deliveries.follow_ratings(
        warehouse, input_dir, Pace(interval="100 milliseconds", state_partitions=2)
    )
    try:
        for rows in (
            [rating(5, timedelta(days=400), votes=50)],
            [rating(9, timedelta(0), votes=8)],
        ):
            stream.processAllAvailable()
            land("rating_updates", *rows)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows_equal(
        warehouse.read(deliveries.LIVE_RATINGS),
        [("m1", START + timedelta(days=400), Decimal(5), 50, 42, 2)],
    )


def test_late_person_update_does_not_overwrite_newer_record(
    spark, warehouse, land, tmp_path
):
    staging_tables = {
        "names_staging": [
            ("p1", "Staged", 170, None, None),
            ("p1", "Staged too", 171, None, None),
        ],
        "director_mapping_staging": [("m1", "p1"), (None, "p2")],
    }
    catalogue = Catalogue.read(spark, write_tables(tmp_path, staging_tables))
    newer = [make_change_row(1, timedelta(days=9), "p1", "Newer", None, None, None)]
    older = [
        make_change_row(
            1 + person, timedelta(0), f"p{person}", "Older", 150, None, None
        )
        for person in (1, 2, 3)
    ]
    for rows in (newer, older):
        deliveries.follow_directors(
            warehouse, catalogue, land("name_updates", *rows), PACE
        ).awaitTermination()
    directors_df = warehouse.read(deliveries.LIVE_DIRECTORS).select(
        "director_id", "name", "height", "update_id"
    )
    assert_rows_equal(directors_df, [("p1", "Newer", None, 1), ("p2", "Older", 150, 3)])


def test_film_keeps_first_seen_country_across_batches(spark, warehouse, land):
    def make_film(movie_id, country):
        return (movie_id, None, None, None, None, country, None, None, None)

    staged_df = spark.createDataFrame(
        [make_film("m1", "A"), make_film("m1", "A"), make_film(None, None)],
        SCHEMAS["movies_staging"],
    )
    for update_id, film in enumerate(
        [
            make_film("m2", "B"),
            make_film("m2", "A"),
            make_film("m1", "B"),
            make_film("m3", "B"),
        ]
    ):
        input_dir = land(
            "movie_updates", make_change_row(update_id, timedelta(0), *film)
        )
    file_per_batch_stream = deliveries.follow_countries(
        warehouse, staged_df, input_dir, Pace(max_batch_bytes=1)
    )
    file_per_batch_stream.awaitTermination()
    assert file_per_batch_stream.lastProgress["batchId"] == 3
    assert_rows_equal(
        deliveries.country_ranking(warehouse),
        [("B", 2, 2, 1), ("A", 1, 0, 2), (None, 1, 0, 3)],
    )


def test_early_ratings_join_within_exact_window_in_any_arrival_order(warehouse, land):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    movie_update = make_change_row(1, timedelta(0), "m1", *[None] * 8)
    batches = [
        ([], [rating(1, -microsecond), rating(2, week - microsecond)]),
        (
            [movie_update, movie_update],
            [rating(2, week - microsecond), rating(3, week), rating(4, timedelta(0))],
        ),
    ]
    for films, ratings in batches:
        input_dirs = land("movie_updates", *films), land("rating_updates", *ratings)
        deliveries.follow_early_ratings(warehouse, *input_dirs, PACE).awaitTermination()
    matches_df = warehouse.read(deliveries.EARLY_RATINGS).select(
        "rating_update_id", "delay_seconds"
    )
    assert_rows_equal(matches_df, [(2, 7 * 86_400 - 1), (4, 0)])


def test_uploaded_files_are_loaded_exactly_once_after_crash(warehouse, tmp_path):
    def upload(name: str, text: str) -> str:
        (tmp_path / "inbox" / name).mkdir(parents=True)
        (tmp_path / "inbox" / name / "genre.csv").write_text(text)
        return str(tmp_path / "inbox")

    with pytest.raises(StreamingQueryException):
        uploads.start_upload_stream(
            make_crashing_warehouse(warehouse, True),
            upload("mon", "a,b\nm1,Noir\nm2\n"),
        ).awaitTermination()
    reopened = reopen_warehouse(warehouse)
    uploads.start_upload_stream(
        reopened, upload("tue", "a,b\nm1,Noir\nm3,Noir\n")
    ).awaitTermination()
    assert_rows_equal(uploads.get_upload_totals(reopened), [("genre.csv", 2, 3, 2, 1)])


def test_batch_builds_and_loads_do_not_overwrite_streamed_uploads(
    spark, warehouse, tmp_path, small_uploads
):
    def stream_and_build(upload_name: str, movie_id: str) -> Warehouse:
        (tmp_path / "inbox" / upload_name).mkdir(parents=True)
        (tmp_path / "inbox" / upload_name / "movie.csv.gz").write_bytes(
            gzip.compress(f"h\n{movie_id},,,,,,,,\n".encode())
        )
        uploads.start_upload_stream(
            reopen_warehouse(warehouse), str(tmp_path / "inbox")
        ).awaitTermination()
        return build_star(reopen_warehouse(warehouse), overwrite=True)

    assert_rows_equal(
        stream_and_build("mon [50%]", "m1").read("dim_movies").select("movie_id"),
        [("m1",)],
    )
    build_from_csv(spark, small_uploads, warehouse.database, overwrite=True).clean_up(
        timedelta(0)
    )
    with pytest.raises(WarehouseError, match="A stream fills"):
        load_uploads(CsvSource(spark, small_uploads), reopen_warehouse(warehouse))
    star = stream_and_build("tue", "m2")
    assert_rows_equal(star.read("dim_movies").select("movie_id"), [("m1",), ("m2",)])
    assert "build_movies_staging" not in star.tables
