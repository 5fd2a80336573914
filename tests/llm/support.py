"""Small test corpora and helpers. All texts, including any credentials in them, are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_sample_dir

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no\xa0break\u2003or\x1cseparator\x85cuts these",
    "İSTANBUL ÀÉ Straße ΣΊΣΥΦΟΣ \u212a \ufeffmark 😀😀 e\u0301 \x00",
    "12345 ... ###",
    "日本語の文章には空白がありません。" * 20,
]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    row key size label block bitmaps secrets quality score language fingerprint group identity count spans chunks
    text_key removed_spans lot copy shuffle_key rate cdf length piece rank sequence_id offset learn id shard odd.name
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of((text or "").translate(_ASCII_LOWER))


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic words mixed with English stop words. Texts of 20 or more words pass the quality rules."""
    rng = random.Random(str(seed))

    def generate_word(position: int) -> str:
        syllables = rng.choices(
            [
                "mor",
                "til",
                "un",
                "ris",
                "ko",
                "lin",
                "sut",
                "wen",
                "poy",
                "zi",
                "gru",
                "hon",
            ],
            k=3,
        )
        return (
            rng.choice(["the", "of", "and", "with"])
            if position % 4 == 1
            else "".join(syllables)
        )

    return "".join(
        generate_word(position) + ("\n" if position % 17 == 16 else " ")
        for position in range(num_words)
    ).strip()


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from (doc_id, text, ...) tuples, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).coalesce(3)


def with_edge_case_rows(texts: list[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign IDs from 0, then append edge-case texts, a duplicate row, a duplicate ID, null IDs and extreme IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    extreme_id_rows = [(-70, generate_prose(-2, 30)), (2**62, texts[-1])]
    return [
        *rows,
        rows[0],
        (1, generate_prose(-1, 30)),
        (None, texts[0]),
        (None, None),
        *extreme_id_rows,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    rows = pq.read_table(
        f"{get_sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_corpus_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = connection.sql(sql)
        assert_rows_equal(result_df.select(expected.columns), expected.fetchall())
