import random
from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from reelmart.session import build_session
from reelmart.sources.catalogue import SCHEMAS
from reelmart.storage.files import unique_name
from reelmart.storage.warehouse import Warehouse
from tests.support import get_sample_dir, write_tables

_NON_NULLABLE_COLUMNS = {"update_id", "changed_at", "delivered_on", "bridge", "name"}

# Synthetic uploads with deliberately malformed content.
_EDGE_CASE_UPLOADS = [
    (90, "genre.csv", 1, ""),
    (90, "genre.csv", 2, "x1,Noir"),
    (90, "genre.csv", 3, "   "),
    (90, "genre.csv", 4, "movie_id,genre"),
    (90, "ratings.csv", 7, "x1,7.25,+10,-0"),
    (90, "ratings.csv", 8, "x2,99.95,1,1"),
    (90, "names.csv", 1, "only a header"),
    (90, "notes.txt", 2, "not a catalogue file"),
    (91, "movie.csv", 1, "x1,A header that looks like data,2000,2000-01-01,90,,,,"),
    (91, "movie.csv", 2, 'x1,"Closed" early,2000,2000-01-01,90,,,,'),
    (91, "movie.csv", 3, 'x1,5" tall\\,2000,2000-02-29,90,NULL,"",,'),
    (91, "movie.csv", 4, "x123456789x,,2000.0,2001-02-29,NULL,,,,"),
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a time zone with daylight saving time to check that no result depends on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, unique_name("test"), str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def set_conf(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing so small tables get the query plans of large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory) -> str:
    """Write the smallest sample catalogue with added duplicates, nulls, conflicting rows and malformed uploads."""
    rng = random.Random(11)
    tables = {}
    for name in SCHEMAS:
        rows = pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet").to_pylist()
        dirty_rows = []
        for i, row in enumerate(
            [] if name == "csv_lines" else rng.sample(rows, len(rows) // 8)
        ):
            column = rng.choice(
                [column for column in row if column not in _NON_NULLABLE_COLUMNS]
            )
            mutated_row = {**row, column: rng.choice([None, rng.choice(rows)[column]])}
            if "update_id" in row:
                mutated_row["update_id"] = 10**9 + i
            dirty_rows += rng.choice([[row], [mutated_row], [mutated_row, mutated_row]])
        tables[name] = [tuple(row.values()) for row in rows + dirty_rows]
    tables["csv_lines"] += [
        (10**9 + i, *line) for i, line in enumerate(_EDGE_CASE_UPLOADS)
    ]
    return write_tables(tmp_path_factory.mktemp("rough"), tables)


@pytest.fixture(scope="session")
def small_uploads(tmp_path_factory) -> str:
    """Write six CSV files small enough to verify the star schema by hand. Movies and people are fictional."""
    folder = tmp_path_factory.mktemp("uploads")
    lines_by_file_name = {
        "movie.csv": [
            "id,title,year,date_published,duration,country,worldwide_gross_income,languages,production_company",
            "m1,Alpha,2017,2017-06-09,120,USA,$ 2500000000,English,North",
            'm2,"Beta, the ""Sequel""",2018,2017-06-09,300,USA,$ 9 200 000,"English, French",North',
            'm3,Gamma,2019,,,"USA, UK",NULL,English,',
            'm4,Žltý dom,2019,2020-02-29,95,,INR 530000,Slovak,""',
            "m5,Alpha,2018,2018-12-31,120,India,$ NULL,Hindi,South",
            "m6,Zeta,2017,2017-01-01,60,India,,Hindi,South",
            "m6,Zeta,2017,2017-01-01,60,India,,Hindi,South",
        ],
        "genre.csv": [
            "movie_id,genre",
            "m1,Drama",
            "m1,Action",
            "m2,Drama",
            "m3,Comedy",
            "m5,Drama",
            "m6,Action",
        ],
        "names.csv": [
            "id,name,height,date_of_birth,known_for_movies",
            "n1,Ada Novak,180,1970-01-01,m1",
            "n2,Bo Lind,NULL,NULL,NULL",
            "n3,Ada Novak,180,1985-05-05,",
            'n4,Cy Moor,195,1960-03-03,"m1,m6"',
            'n5,Di Park,165,,""',
            "n6,Ed Roos,210,1990-09-09,",
        ],
        "ratings.csv": [
            "movie_id,avg_rating,total_votes,median_rating",
            *[
                "m1,8.1,900,8",
                "m2,7.0,500,7",
                "m3,5.5,40,6",
                "m4,10.0,3,10",
                "m5,6.4,75,6",
                "m9,1.0,1,1",
            ],
        ],
        "director_mapping.csv": [
            "movie_id,name_id",
            "m1,n1",
            "m1,n2",
            "m2,n1",
            "m3,n3",
            "m5,n8",
            "m6,n4",
            "m9,n2",
        ],
        "role_mapping.csv": [
            "movie_id,name_id,category",
            "m1,n4,actor",
            "m1,n5,actress",
            "m2,n5,actor",
            "m3,n9,actor",
        ],
    }
    for name, lines in lines_by_file_name.items():
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)
