"""Tests for CSV loading. All malformed lines in this module are synthetic."""

import gzip
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.sources.archive import restore_uploads
from reelmart.sources.arrivals import file_arrivals
from reelmart.sources.catalogue import SCHEMAS
from reelmart.sources.csv_source import CsvFormat, CsvSource, MissingFilesError
from reelmart.sources.loading import (
    LOAD_REPORT,
    QUARANTINE,
    BadLineError,
    OnBadLine,
    load_uploads,
    recover_quarantined_lines,
    upload_formats,
)
from reelmart.sources.schemas import GENRES, MOVIES, NAMES, RATINGS
from reelmart.storage.warehouse import WarehouseError
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture
def source(spark, tmp_path):
    """Provide a factory that writes files to a source directory and returns its `CsvSource`."""

    def make_source(files: dict[str, str | bytes]) -> CsvSource:
        for name, content in files.items():
            path = tmp_path / "in box" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
        return CsvSource(spark, str(tmp_path / "in box"))

    return make_source


def get_parse_results(source, table, lines: list[str]) -> dict[str, object]:
    """Map each line to its rejection reason, or to its parsed values if it is valid."""
    parsed_df = source({table.file_name: "\n".join(["header", *lines])}).read(
        table, CsvFormat.of_upload(table)
    )
    rows = collect_rows(
        parsed_df.filter("is_data").select("line_text", "reason", *table.columns)
    )
    return {line: reason or tuple(values) for line, reason, *values in rows}


def reference_split_csv_line(line: str) -> list[str | None] | None:
    fields, start = [], 0
    while start <= len(line):
        if line[start : start + 1] != '"':
            end = (line + ",").index(",", start)
            fields.append(line[start:end] or None)
        else:
            end = start + 1
            while line[end : end + 2] == '""' or line[end : end + 1] not in ('"', ""):
                end += 2 if line[end] == '"' else 1
            if line[end : end + 2] not in ('"', '",'):
                return None
            fields.append(line[start + 1 : end].replace('""', '"'))
            end += 1
        start = end + 1
    return fields


def test_random_lines_match_reference_parser(source):
    rng = random.Random(3)
    lines = {
        "".join(rng.choices('""",,a \\é\u2028\x85🎬', k=rng.randint(1, 9)))
        for _ in range(20_000)
    }
    expected = {}
    for line in lines:
        fields = reference_split_csv_line(line)
        expected[line] = (
            "quoting"
            if fields is None
            else tuple(fields) if len(fields) == 2 else "field_count"
        )
    assert get_parse_results(source, GENRES, list(lines)) == expected


def test_very_long_lines_are_validated_without_truncation(source):
    many_quotes = 'm1,"' + 'a""' * 100_000 + '"'
    many_fields = '"a",' * 100_000
    assert get_parse_results(source, GENRES, [many_quotes, many_fields]) == {
        many_quotes: "too_long",
        many_fields: "field_count",
    }


def test_numeric_parsing(source):
    expected = {
        "m1,7.25,+5,-0": ("m1", Decimal("7.3"), 5, 0),
        "m1,-7.25,007,": ("m1", Decimal("-7.3"), 7, None),
        'm1,"99.949",9223372036854775807,-9223372036854775808': (
            "m1",
            Decimal("99.9"),
            2**63 - 1,
            -(2**63),
        ),
        "m1,0." + "4" * 60 + ",1,1": ("m1", Decimal("0.4"), 1, 1),
        **dict.fromkeys(
            [
                f"m1,{mean},1,1"
                for mean in ["99.95", "100.0", "7.", ".5", "1e1", " 7", '""']
            ],
            "bad_type",
        ),
        **dict.fromkeys(
            [
                f"m1,7,{votes},1"
                for votes in [2**63, "1.0", "NULL", "٣", "1 ", "1\u2028"]
            ],
            "bad_type",
        ),
    }
    assert get_parse_results(source, RATINGS, list(expected)) == expected


def test_dates_lengths_null_tokens_and_rejection_reason_precedence(source):
    expected = {
        "🎬" * 10
        + ", A ,,2020-02-29,": ("🎬" * 10, " A ", None, date(2020, 2, 29), None),
        'NULL,Null,"NULL",0001-01-01,""': (None, "Null", None, date(1, 1, 1), None),
        "n1,A,,1582-10-10,": ("n1", "A", None, date(1582, 10, 10), None),
        **dict.fromkeys(
            [
                f"n1,A,,{day},"
                for day in ["2019-02-30", "2019", "2019-1-1", "0000-01-01"]
            ],
            "bad_type",
        ),
        "n1234567890,A,,,": "too_long",
        "n1234567890,A,tall,,": "bad_type",
        "n1234567890,NULL,tall,,": "missing",
        "n1,,tall": "field_count",
        'n1,"': "quoting",
    }
    assert get_parse_results(source, NAMES, list(expected)) == expected


def test_only_first_line_of_each_file_is_header(source, warehouse):
    files = {
        "genre.csv": "\ufeffa,b\r\nm1,Drama\r\na,b\r\n",
        "blank/genre.csv": "\nm2,Drama",
        "bare/genre.csv": "movie_id,genre\n",
        "packed/genre.csv/part-0.gz": gzip.compress(b"movie_id,genre\nm3,Drama\n"),
    }
    load_uploads(replace(source(files), allow_missing=True), warehouse)
    assert_rows_equal(
        warehouse.read(GENRES.name),
        [("m1", "Drama"), ("a", "b"), ("m2", "Drama"), ("m3", "Drama")],
    )
    assert warehouse.read(MOVIES.name).schema == MOVIES.schema
    assert (
        warehouse.read(MOVIES.name).isEmpty() and warehouse.read(QUARANTINE).isEmpty()
    )


def test_skips_only_header_when_file_has_multiple_splits(source, warehouse, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    rows = [(f"m{i}", "Drama") for i in range(2_000)]
    load_uploads(
        source({"genre.csv": "\n".join(map(",".join, rows))}),
        warehouse,
        upload_formats([GENRES]),
    )
    assert_rows_equal(warehouse.read(GENRES.name), rows[1:])


def test_archived_file_restored_in_parts_loads_as_one_file(spark, warehouse, tmp_path):
    lines = [(i, 4, "genre.csv", i, f"m{i},Drama") for i in range(1, 40)]
    archive_df = spark.createDataFrame(
        [*lines, (40, 4, "genre.csv", 40, "bad")], SCHEMAS["csv_lines"]
    )
    restore_uploads(archive_df, str(tmp_path / "restored"), part_lines=10)
    restored = CsvSource(spark, str(tmp_path / "restored"))
    load_uploads(restored, warehouse, upload_formats([GENRES]))
    assert_rows_equal(
        warehouse.read(GENRES.name), [(f"m{i}", "Drama") for i in range(2, 40)]
    )
    load_uploads(restored, warehouse, upload_formats([GENRES]), OnBadLine.REFUSE_FILE)
    assert collect_rows(warehouse.read(LOAD_REPORT)) == [
        ("4", "genre.csv", "refused", 39, 1, 0)
    ]
    assert warehouse.read(GENRES.name).isEmpty()


def test_bad_line_policy_rejects_line_file_or_load(source, warehouse):
    uploads = source(
        {"mon/genre.csv": "h\nm1,Drama\n", "tue + wed/genre.csv": "h\nm2,Drama\nm3\n"}
    )
    formats = upload_formats([GENRES])

    load_uploads(uploads, warehouse, formats, OnBadLine.QUARANTINE)
    assert_rows_equal(warehouse.read(GENRES.name), [("m1", "Drama"), ("m2", "Drama")])
    assert collect_rows(warehouse.read(QUARANTINE)) == [
        ("tue + wed", "genre.csv", "m3", "field_count")
    ]

    load_uploads(uploads, warehouse, formats, OnBadLine.REFUSE_FILE)
    assert_rows_equal(warehouse.read(GENRES.name), [("m1", "Drama")])
    with pytest.raises(WarehouseError, match="whole or not at all"):
        recover_quarantined_lines(warehouse)

    tables_before = dict(warehouse.tables)
    with pytest.raises(BadLineError, match="field_count"):
        load_uploads(uploads, warehouse, formats, OnBadLine.FAIL)
    assert warehouse.tables == tables_before


def test_reloading_table_replaces_only_its_quarantined_lines(source, warehouse):
    uploads = source({"genre.csv": "h\nbad genre", "ratings.csv": "h\nbad rating"})
    load_uploads(uploads, warehouse, upload_formats([GENRES, RATINGS]))
    load_uploads(
        source({"genre.csv": "h\nstill bad"}), warehouse, upload_formats([GENRES])
    )
    assert_rows_equal(
        warehouse.read(QUARANTINE).select("line_text"),
        [("still bad",), ("bad rating",)],
    )


def test_explicit_format_overrides_source_default(source):
    uploads = source({"genre.csv": 'a,b\nNULL,""\n'})

    def read_genres(csv_format):
        return uploads.read(GENRES, csv_format).filter("is_data").select(GENRES.columns)

    assert_rows_equal(read_genres(None), [("a", "b"), (None, None)])
    assert_rows_equal(read_genres(CsvFormat(skip_header=True)), [("NULL", "")])


@pytest.mark.parametrize("split_bytes", ["128m", "500"])
def test_line_breaks_inside_quotes(source, warehouse, configure, split_bytes):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    rng = random.Random(5)
    texts = [
        None,
        "",
        "NULL",
        *[
            "".join(rng.choices('"",\r\n\\ a#é\0', k=rng.randint(1, 7)))
            for _ in range(3_000)
        ],
    ]
    rows = [(rng.choice(texts), text) for text in texts]

    def encode_field(text):
        if text is None or (text and not set(text) & set('",\r\n')):
            return text or ""
        return '"' + text.replace('"', '""') + '"'

    lines = [
        "movie_id,genre",
        *[",".join(map(encode_field, row)) for row in rows],
        "one,too,many",
    ]
    uploads = source(
        {
            "unix/genre.csv": "\n".join(lines),
            "windows/genre.csv": "\r\n".join(lines) + "\r\n",
        }
    )
    load_uploads(uploads, warehouse, upload_formats([GENRES], multiline=True))
    assert_rows_equal(warehouse.read(GENRES.name), rows * 2)
    assert (
        collect_rows(warehouse.read(QUARANTINE).select("line_text", "reason"))
        == [("one,too,many", "field_count")] * 2
    )


def test_multiline_records_span_splits_and_follow_quoting_rules(
    source, warehouse, configure
):
    configure("spark.sql.files.maxPartitionBytes", "64")
    long_value = "line\n" * 100
    lines = [
        '"movie\nid",genre',
        'm1,5" tall',
        f'm2,"{long_value}"',
        'm3,"a\nb" c',
        "",
        "m4,Noir",
        'm5,"never\nclosed',
    ]
    csv_format = CsvFormat(skip_header=True, multiline=True, check_lengths=False)
    load_uploads(
        source({"genre.csv": "\n".join(lines)}), warehouse, {GENRES: csv_format}
    )
    assert_rows_equal(
        warehouse.read(GENRES.name),
        [("m1", '5" tall'), ("m2", long_value), ("m4", "Noir")],
    )
    rejected_df = warehouse.read(QUARANTINE).select("line_text", "reason")
    assert_rows_equal(
        rejected_df,
        [
            (line, "quoting")
            for record in (lines[3], lines[6])
            for line in record.split("\n")
        ],
    )


def test_missing_source_directory_raises(spark, warehouse, tmp_path):
    with pytest.raises(WarehouseError, match="does not exist"):
        load_uploads(CsvSource(spark, str(tmp_path / "mistyped")), warehouse)


def test_detects_headers_in_single_scan_without_shuffle(source, configure):
    configure("spark.sql.files.openCostInBytes", "1")
    uploads = source(
        {f"{upload}/genre.csv": f"a,b\na,b\nm{upload},Noir\n" for upload in range(40)}
    )
    genres_df = (
        uploads.read(GENRES, CsvFormat.of_upload(GENRES))
        .filter("is_data")
        .select(GENRES.columns)
    )
    assert_rows_equal(
        genres_df,
        [row for upload in range(40) for row in [("a", "b"), (f"m{upload}", "Noir")]],
    )
    assert (
        "Exchange" not in get_physical_plan(genres_df)
        and get_physical_plan(genres_df).count("FileScan") == 1
    )
    assert genres_df.rdd.getNumPartitions() == 8


@pytest.mark.parametrize("last_line", ["m9,Noir", 'm9,"Noir"'])
def test_unmatched_quote_quarantines_each_affected_line_separately(
    source, warehouse, configure, last_line
):
    configure("spark.sql.files.maxPartitionBytes", "512k")
    lines = [
        "movie_id,genre",
        "m1,Drama",
        'm2,"stray',
        *[f"x{i},Drama" for i in range(300_000)],
        last_line,
    ]
    load_uploads(
        source({"genre.csv": "\n".join(lines)}),
        warehouse,
        upload_formats([GENRES], multiline=True),
    )
    assert_rows_equal(warehouse.read(GENRES.name), [("m1", "Drama")])
    rejected_df = (
        warehouse.read(QUARANTINE)
        .groupBy("reason")
        .agg(F.count("*"), F.max(F.length("line_text")))
    )
    assert_rows_equal(rejected_df, [("quoting", 300_002, len("x299999,Drama"))])


def test_long_valid_records_parse_without_affecting_adjacent_records(source, configure):
    configure("spark.sql.files.maxPartitionBytes", "20k")
    rows = [
        (f"m{i}", "line\n" * 30_000 if i % 1_000 == 500 else "Noir")
        for i in range(2_000)
    ]
    text = "\n".join(
        f'{film},"{genre}"' if "\n" in genre else f"{film},{genre}"
        for film, genre in rows
    )
    parsed_df = source({"genre.csv": text}).read(
        GENRES, CsvFormat(multiline=True, check_lengths=False)
    )
    assert_rows_equal(parsed_df.select(GENRES.columns), rows)


def test_gzipped_files_load_under_uncompressed_file_name(source, warehouse):
    gzipped = gzip.compress(b"movie_id,genre\nm1,Drama\nbad\n")
    load_uploads(
        source({"genre.csv.gz": gzipped, "mon/genre.csv.gz": gzipped}),
        warehouse,
        upload_formats([GENRES]),
    )
    assert_rows_equal(warehouse.read(GENRES.name), [("m1", "Drama")] * 2)
    assert_rows_equal(
        warehouse.read(QUARANTINE),
        [(name, "genre.csv", "bad", "field_count") for name in ("in box", "mon")],
    )


def test_missing_files_are_reported_and_abort_load(source, warehouse):
    uploads = source(
        {"genre.csv": "h\nm1,Drama", "Ratings.csv": "h", "mon/names.csv.part": "h"}
    )
    with pytest.raises(MissingFilesError, match="holds ratings.csv, names.csv"):
        load_uploads(uploads, warehouse, upload_formats([GENRES, RATINGS, NAMES]))
    assert not warehouse.tables


def test_arrivals_are_reported_per_upload(source):
    files = {
        "genre.csv": "h\nm1,Drama\n\nbad\n",
        "a + b/movie.csv.gz": gzip.compress(b"h\nm1\n"),
        "a + b/names.csv": "",
        "a + b/genre.csv/part-0": "h\nm1,Noir",
        "a + b/genre.csv/part-1": "h\nm2,Noir",
        "a + b/role_mapping.csv": "only a header\n",
        "a + b/ratings.csv.part": "h\nm1",
    }
    arrivals_df = file_arrivals(source(files))
    assert_rows_equal(
        arrivals_df.filter("upload = 'a + b'").drop("upload"),
        [
            ("movie.csv", "arrived", 1),
            ("names.csv", "empty", 0),
            ("genre.csv", "arrived", 2),
            ("role_mapping.csv", "empty", 0),
            ("ratings.csv.part", "unexpected", 1),
            ("ratings.csv", "missing", None),
            ("director_mapping.csv", "missing", None),
        ],
    )
    root_summary_df = (
        arrivals_df.filter("upload = 'in box'")
        .groupBy("status")
        .agg(F.count("*"), F.sum("data_lines"))
    )
    assert_rows_equal(root_summary_df, [("arrived", 1, 2), ("missing", 5, None)])


def test_retry_moves_valid_lines_to_staging_and_is_idempotent(source, warehouse):
    files = {
        "ratings.csv": "h\nNULL,7,1,1\nm2,NULL,1,1\nm2,NULL,1,1\nm3,null,1,1",
        "names.csv": "h\np1,NULL,,,",
    }
    load_uploads(source(files), warehouse, upload_formats([RATINGS, NAMES]))
    assert recover_quarantined_lines(warehouse) == {RATINGS: 2, NAMES: 0}
    assert_rows_equal(
        warehouse.read(RATINGS.name),
        [("NULL", Decimal("7.0"), 1, 1), *[("m2", None, 1, 1)] * 2],
    )
    assert_rows_equal(
        warehouse.read(QUARANTINE).select("line_text"),
        [("m3,null,1,1",), ("p1,NULL,,,",)],
    )
    tables_before = dict(warehouse.tables)
    assert recover_quarantined_lines(warehouse) == {RATINGS: 0, NAMES: 0}
    assert warehouse.tables == tables_before
