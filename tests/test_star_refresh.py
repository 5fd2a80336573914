"""Tests for incrementally refreshing a stored star schema. All test data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.plans import sql
from reelmart.plans.build import (
    DIMENSIONS,
    FACT,
    STAR_TABLES,
    build_from_csv,
    build_from_tables,
)
from reelmart.plans.refresh import refresh_star
from reelmart.quality.checks import fact_key_coverage
from reelmart.sources.catalogue import Catalogue, Deliveries
from reelmart.star import changes
from reelmart.storage.warehouse import Warehouse, WarehouseError
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    write_tables,
)


def make_change_row(update_id: int, day: int, *values) -> tuple:
    return (update_id, datetime(2025, 1, day), date(2025, 2, 1), *values)


@pytest.fixture
def deliveries(spark, tmp_path_factory):
    return lambda **tables: Deliveries.read(
        spark, write_tables(tmp_path_factory.mktemp("delivery"), tables)
    )


def test_refresh_matches_sql_and_is_idempotent(spark, rough_data, warehouse):
    build_from_tables(Catalogue.read(spark, rough_data), warehouse, refreshable=True)
    refresh_star(warehouse, Deliveries.read(spark, rough_data))
    summary_df = refresh_star(warehouse, Deliveries.read(spark, rough_data))

    assert_rows_equal(
        summary_df.select("table_name", "rows_added", "rows_removed"),
        [(name, 0, 0) for name in STAR_TABLES],
    )
    for name in STAR_TABLES:
        stored_df = spark.table(f"{warehouse.database}.{name}")
        reference_sql = getattr(sql, f"REFRESH_{name.upper()}")
        assert_matches_sql(
            stored_df,
            rough_data,
            f"SELECT {', '.join(stored_df.columns)} FROM ({reference_sql})",
        )
    assert {
        row.dangling_keys
        for row in fact_key_coverage(warehouse.read(FACT), warehouse.read).collect()
    } == {0}


def test_applies_successive_batches_after_failed_refresh(
    spark, small_uploads, warehouse, deliveries, monkeypatch
):
    star = build_from_csv(spark, small_uploads, warehouse.database, refreshable=True)
    original_rows = collect_rows(star.read(FACT))
    first_batch = deliveries(
        movie_updates=[
            make_change_row(1, 5, "m1", "Retitled", *[None] * 7),
            make_change_row(2, 5, "m9", "Late", *[None] * 7),
        ],
        name_updates=[
            make_change_row(1, 9, "n1", "Ada Novak", 181, None, None),
            make_change_row(2, 9, "n8", "Fay Orr", *[None] * 3),
        ],
        rating_updates=[make_change_row(1, 9, "m6", Decimal("4.0"), 10, 4)],
        mapping_updates=[make_change_row(1, 5, "genre", "m7", "Adventure", None, None)],
    )
    second_batch = deliveries(
        name_updates=[make_change_row(3, 2, "n1", "An older change", 150, None, None)],
        rating_updates=[
            make_change_row(2, 2, "m6", Decimal("9.0"), 1, 9),
            make_change_row(3, 2, "m7", Decimal("5.0"), 1, 5),
        ],
        mapping_updates=[make_change_row(2, 6, "director", "m7", None, "n6", None)],
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(changes, "refreshed_fact", lambda *_: 1 / 0)
        refresh_star(star, first_batch)
    reopened = Warehouse(spark, star.database)
    assert [reopened.tables[name].row_count for name in DIMENSIONS] == [6, 4, 3, 3, 4]

    refresh_star(reopened, first_batch)
    refresh_star(reopened, second_batch)
    assert {("m1", "Alpha"), ("m9", "Late")} <= set(
        collect_rows(reopened.read("dim_movies").select("movie_id", "title"))
    )
    assert_rows_equal(
        reopened.read("dim_genres"),
        enumerate(["Action", "Comedy", "Drama", "Adventure"], 1),
    )
    heights = {"n1": 181, "n2": None, "n3": 180, "n4": 195, "n6": 210, "n8": None}
    assert_rows_equal(
        reopened.read("dim_directors").select("director_id", "height"), heights.items()
    )
    assert_rows_equal(
        reopened.read(FACT),
        [row for row in original_rows if row[-1] not in ("m5", "m9")]
        + [
            (14, Decimal("6.4"), 3, "m5", date(2018, 12, 31), "n8", None, "m5"),
            (15, Decimal("4.0"), 1, "m6", date(2017, 1, 1), "n4", None, "m6"),
            (16, Decimal("1.0"), None, "m9", None, "n2", None, "m9"),
            (17, Decimal("5.0"), 4, None, None, "n6", None, "m7"),
        ],
    )


def test_single_rating_update_skips_person_tables_and_rewrites_few_fact_rows(
    spark, rough_data, warehouse, deliveries
):
    old_tables = dict(
        build_from_tables(
            Catalogue.read(spark, rough_data), warehouse, refreshable=True
        ).tables
    )
    movie_id = warehouse.read(FACT).agg(F.min("dim_movies_movie_id")).first()[0]
    refresh_star(
        warehouse,
        deliveries(
            rating_updates=[make_change_row(1, 9, movie_id, Decimal("0.1"), 10, 4)]
        ),
    )

    new_folders = {
        name: set(table.folders) - set(old_tables[name].folders)
        for name, table in warehouse.tables.items()
    }
    assert {name: len(folders) for name, folders in new_folders.items() if folders} == {
        FACT: 1,
        "current_ratings": 1,
    }
    assert (
        spark.read.parquet(*new_folders[FACT]).count() < old_tables[FACT].row_count / 8
    )
    fact_df = warehouse.read(FACT)
    assert_rows_equal(
        fact_df.filter(F.col("source_movie_id") == movie_id)
        .select("rating")
        .distinct(),
        [(Decimal("0.1"),)],
    )
    assert (
        fact_df.count()
        == fact_df.select("rating_id").distinct().count()
        == warehouse.tables[FACT].row_count
    )


def test_refresh_rejects_non_refreshable_warehouse(warehouse, deliveries):
    with pytest.raises(WarehouseError, match="refreshable"):
        refresh_star(warehouse, deliveries())
