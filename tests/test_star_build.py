"""Tests for building the star schema and its reports. All test data is synthetic."""

import shutil
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from reelmart.plans.build import (
    DIMENSIONS,
    FACT,
    STAR_TABLES,
    BuildState,
    build_from_csv,
    build_from_tables,
)
from reelmart.plans.dashboard import publish_dashboard
from reelmart.quality.checks import fact_key_coverage
from reelmart.sources.catalogue import Catalogue
from reelmart.sources.csv_source import MissingFilesError
from reelmart.sources.loading import QUARANTINE, OnBadLine
from reelmart.sources.schemas import STAGING_TABLES
from reelmart.star import queries, reports
from reelmart.star.dimensions import Grain
from reelmart.star.fact import FACT_COLUMNS, MOVIE_KEY
from reelmart.star.literal_fact import expand_runs
from reelmart.star.sql import UNNUMBERED_LITERAL_FACT
from reelmart.storage.files import exists, unique_name
from reelmart.storage.warehouse import TableExistsError, Warehouse, WarehouseError
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
    write_tables,
)

SEQUEL_TITLE = 'Beta, the "Sequel"'


@pytest.fixture(scope="module")
def stars(spark, small_uploads) -> dict[Grain, Warehouse]:
    return {
        grain: build_from_csv(
            spark,
            small_uploads,
            unique_name("small"),
            grain=grain,
            on_bad_line=OnBadLine.FAIL,
        )
        for grain in Grain
    }


def listed(warehouse) -> set[str]:
    return {
        table.name for table in warehouse.spark.catalog.listTables(warehouse.database)
    }


def make_failing_audit(failing_table: str):
    def audit(table, _df):
        if table == failing_table:
            raise InterruptedError(table)

    return audit


def make_film_row(movie_id, title="Title", duration=None, takings=None):
    return (movie_id, title, None, None, duration, None, takings, None, None)


def test_builds_dimensions_from_small_uploads(stars):
    star = stars[Grain.CONFORMED]
    assert listed(star) == {*STAR_TABLES, QUARANTINE}
    movies = {row.movie_id: row for row in star.read("dim_movies").collect()}
    assert star.read("dim_movies").count() == len(movies) == 6
    assert (movies["m3"].worldwide_gross_income, movies["m3"].production_company) == (
        "NULL",
        None,
    )
    assert movies["m4"].production_company == ""
    heights = [("n1", 180), ("n2", None), ("n3", 180), ("n4", 195)]
    assert_rows_equal(
        star.read("dim_directors").select("director_id", "height"), heights
    )
    assert_rows_equal(
        star.read("dim_roles").select("role_id", "role_name"),
        [("n4", "actor"), ("n5", "actor"), ("n5", "actress")],
    )
    days = [date(2017, 1, 1), date(2017, 6, 9), date(2018, 12, 31), date(2020, 2, 29)]
    assert_rows_equal(
        star.read("dim_date"), [(day, day.day, day.month, day.year) for day in days]
    )
    assert_rows_equal(
        star.read("dim_genres"), enumerate(["Action", "Comedy", "Drama"], 1)
    )
    assert_rows_equal(
        stars[Grain.LITERAL].read("dim_genres"),
        enumerate(["Action"] * 2 + ["Comedy"] + ["Drama"] * 3, 1),
    )


@pytest.mark.parametrize(
    ("grain", "rows_per_film"),
    [(Grain.CONFORMED, [8, 1, 1, 1, 1, 1]), (Grain.LITERAL, [30, 6, 1, 1, 3, 1])],
)
def test_builds_fact_table_from_small_uploads(stars, grain, rows_per_film):
    fact_df = stars[grain].read(FACT)
    rows = fact_df.orderBy("rating_id").collect()
    assert fact_df.columns == FACT_COLUMNS
    assert [row.rating_id for row in rows] == list(range(1, sum(rows_per_film) + 1))
    expected_counts = Counter(
        dict(zip(["m1", "m2", "m3", "m4", "m5", None], rows_per_film))
    )
    assert [row[MOVIE_KEY] for row in rows] == list(expected_counts.elements())
    assert rows[-1][1:] == (Decimal("1.0"), None, None, None, "n2", None)


@pytest.mark.parametrize("grain", Grain)
def test_reports_are_the_same_at_both_grains(stars, grain):
    charts = {
        "top_countries": [("India", 2), ("USA", 2), ("USA, UK", 1), (None, 1)],
        "longest_movies": [
            (SEQUEL_TITLE, 300),
            ("Alpha", 120),
            ("Alpha", 120),
            ("Žltý dom", 95),
            ("Zeta", 60),
        ],
        "top_usd_revenue": [("Alpha", 2_500_000_000), (SEQUEL_TITLE, 9_200_000)],
        "tallest_directors": [("Cy Moor", 195), ("Ada Novak", 180)],
        "most_prolific_directors": [("Ada Novak", 3), ("Bo Lind", 1)],
    }
    expected = [
        (name, rank, *row)
        for name, rows in charts.items()
        for rank, row in enumerate(rows, 1)
    ]
    assert_rows_equal(publish_dashboard(stars[grain], strict=True), expected)


def test_reports_are_ordered_and_use_pruned_scan_without_full_sort(stars):
    movies_df = stars[Grain.CONFORMED].read("dim_movies")
    assert collect_rows(reports.countries_by_films(movies_df, k=3)) == [
        ("India", 2),
        ("USA", 2),
        ("USA, UK", 1),
    ]
    plan = get_physical_plan(reports.films_by_duration(movies_df))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert (
        "ReadSchema: struct<title:string,duration:bigint>" in plan
        and "IsNotNull(duration)" in plan
    )


def test_report_deduplicates_films_before_limit(spark, tmp_path):
    movies = [make_film_row("m1", "Long", 900)] * 50 + [
        make_film_row(f"m{i}", "Tied", 100) for i in range(2, 9)
    ]
    data = write_tables(
        tmp_path, {"movies_staging": [*movies, make_film_row("m9", None, 100)]}
    )
    assert collect_rows(queries.longest_movies(spark, data)) == [
        ("Long", 900),
        *[("Tied", 100)] * 4,
    ]


@pytest.mark.parametrize(
    "takings", ["$5", "$ 1,000", "$ 12.5", "$ 9223372036854775808"]
)
def test_unparseable_revenue_is_dropped_unless_strict(spark, tmp_path, takings):
    movies = [
        make_film_row("m1", takings=takings),
        make_film_row("m2", takings="$ -3"),
        make_film_row("m3", takings="INR 9"),
    ]
    data = write_tables(tmp_path, {"movies_staging": movies})
    assert collect_rows(queries.top_usd_revenue(spark, data)) == [("Title", -3)]
    with pytest.raises(SparkRuntimeException, match="Unreadable dollar amount"):
        queries.top_usd_revenue(spark, data, strict=True).collect()


def test_expanded_literal_fact_matches_sql_joins(spark, rough_data, tmp_path):
    expand_runs(queries.fact_ratings_literal(spark, rough_data)).write.parquet(
        str(tmp_path / "fact")
    )
    with connect_duckdb(rough_data) as connection:
        connection.execute(f"CREATE TABLE built AS FROM '{tmp_path}/fact/*.parquet'")
        connection.execute(f"""CREATE TABLE joined AS
            SELECT row_number() OVER (ORDER BY source_movie_id, avg_rating) AS rating_id, * EXCLUDE (source_movie_id)
            FROM ({UNNUMBERED_LITERAL_FACT})""")

        def count_mismatches(built_columns: str, joined_columns: str) -> int:
            left = f"SELECT {built_columns} FROM built"
            right = f"SELECT {joined_columns} FROM joined"
            return len(
                connection.sql(
                    f"({left} EXCEPT ALL {right}) UNION ALL ({right} EXCEPT ALL {left})"
                )
            )

        assert len(connection.table("built")) > 1_000_000
        assert count_mismatches("* EXCLUDE (rating_id)", "* EXCLUDE (rating_id)") == 0
        assert (
            count_mismatches(
                f"rating_id, rating, {MOVIE_KEY}", "rating_id, avg_rating, id"
            )
            == 0
        )


def test_dangling_fact_keys_are_counted(stars):
    star = stars[Grain.CONFORMED]

    def read_dimension(name):
        return (
            star.read(name).filter("movie_id <> 'm1'")
            if name == "dim_movies"
            else star.read(name)
        )

    assert (MOVIE_KEY, 13, 1, 8, 4, 1) in collect_rows(
        fact_key_coverage(star.read(FACT), read_dimension)
    )


def test_interrupted_build_resumes_without_source_files(
    spark, stars, small_uploads, warehouse
):
    with pytest.raises(InterruptedError):
        build_from_csv(
            spark,
            small_uploads,
            warehouse.database,
            audit=make_failing_audit("dim_roles"),
        )
    assert listed(warehouse) == {
        *DIMENSIONS[:3],
        QUARANTINE,
        *[table.name for table in STAGING_TABLES],
    }
    completed_tables = {
        name: Warehouse(spark, warehouse.database).tables[name]
        for name in DIMENSIONS[:3]
    }

    def rerun_build(**options):
        return build_from_csv(
            spark,
            "/uploads/are/gone",
            unique_name("resumed"),
            warehouse.location,
            **options,
        )

    with pytest.raises(TableExistsError):
        rerun_build()
    with pytest.raises(WarehouseError, match="other options"):
        rerun_build(resume=True, grain=Grain.LITERAL)
    resumed = rerun_build(resume=True)
    assert listed(resumed) == {*STAR_TABLES, QUARANTINE}
    assert {name: resumed.tables[name] for name in completed_tables} == completed_tables
    assert list(BuildState.of(resumed).written_in_run.values()) == [1, 1, 1, 2, 2, 2]
    for name in STAR_TABLES:
        assert_rows_equal(
            resumed.read(name), collect_rows(stars[Grain.CONFORMED].read(name))
        )
    resumed_again = rerun_build(resume=True)
    assert (resumed_again.tables, resumed_again.notes) == (
        resumed.tables,
        resumed.notes,
    )
    resumed_again.clean_up(timedelta(0))
    assert not exists(spark, f"{resumed_again.location}/*_staging_*")


def test_misnamed_file_fails_build_and_preserves_existing_tables(
    spark, stars, small_uploads, tmp_path
):
    star = stars[Grain.CONFORMED]
    uploads = shutil.copytree(small_uploads, tmp_path / "uploads")
    (uploads / "ratings.csv").rename(uploads / "rating.csv")
    with pytest.raises(MissingFilesError, match="holds ratings.csv"):
        build_from_csv(spark, str(uploads), star.database, overwrite=True)
    reopened = Warehouse(spark, star.database, read_only=True)
    assert (reopened.tables, reopened.notes) == (star.tables, star.notes)


def test_rebuild_requires_overwrite_and_is_atomic(
    spark, small_uploads, warehouse, tmp_path
):
    star = build_from_csv(spark, small_uploads, warehouse.database)
    old_tables = {name: star.tables[name] for name in STAR_TABLES}
    new_catalogue = Catalogue.read(
        spark, write_tables(tmp_path, {"movies_staging": [make_film_row("m7")]})
    )
    with pytest.raises(TableExistsError):
        build_from_tables(new_catalogue, star)
    with pytest.raises(InterruptedError):
        build_from_tables(
            new_catalogue, star, overwrite=True, audit=make_failing_audit(FACT)
        )
    assert {name: star.tables[name] for name in STAR_TABLES} == old_tables
    assert spark.table(f"{star.database}.dim_movies").count() == 6

    build_from_tables(new_catalogue, star, resume=True)
    assert listed(star) == {*STAR_TABLES, QUARANTINE}
    assert [spark.table(f"{star.database}.{name}").count() for name in STAR_TABLES] == [
        1,
        0,
        0,
        0,
        0,
        0,
    ]
