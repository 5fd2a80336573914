"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text (Xia et al., "FastCDC", 2016), and chunk boundaries are placed at its
local minima (Bjørner, Blass and Gurevich, 2010). A boundary depends only on the surrounding bytes, so a passage
produces the same chunks regardless of its offset or any insertions before it. Chunks are shuffled as digests, not
text. A chunk that also occurs earlier in the corpus is a duplicate, and long runs of duplicates are removed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reelmart.llm.execution import (
    join_to_corpus,
    short_lived_shuffles,
    ship_package_to_workers,
)
from reelmart.llm.text import replace_spans, text_or_empty
from reelmart.operators.joins import skew_join
from reelmart.storage.parquet import Snapshot
from reelmart.storage.scratch import materialize, scratch_folder, scratch_scope

# Chunk boundaries are more than this many bytes apart, and about twice as far on average.
RADIUS = 24
# Minimum length, in characters, of a duplicate span to remove. Shorter spans are common phrases and are kept.
MIN_SPAN = 100

# One random number per byte value. Each step shifts the hash by one bit, giving a 16-byte rolling window.
GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([value])) & 0xFFFF for value in range(256)], np.uint16
)
_WINDOW = 16

_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
_INSIDE_WORD = np.uint32(1 << 16)
_INSIDE_CHARACTER = np.uint32(1 << 17)
_MAX_DOC_ID = 2**63 - 1
_CHUNKS_SCHEMA = (
    "array<struct<high: long, low: long, start: int, end: int, again: boolean>>"
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` at each byte by summing over windows of doubling length."""
    hashes, width = GEAR_TABLE.take(data), 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _enforce_min_spacing(candidates: np.ndarray, radius: int) -> list[int]:
    """Keep only boundaries more than `radius` apart, since in periodic text the minimum hash recurs every few bytes."""
    boundaries = []
    for offset in candidates.tolist():
        if not boundaries or offset - boundaries[-1] > radius:
            boundaries.append(offset)
    return boundaries


def find_chunk_boundaries(text: bytes, radius: int = RADIUS) -> np.ndarray:
    """Return the byte offsets of each chunk start and the end of the text, splitting before a word where possible."""
    data = np.frombuffer(text, np.uint8)
    rank = gear_hashes(data[:-1]) + _INSIDE_WORD * ~_IS_SPACE.take(data[:-1])
    rank += _INSIDE_CHARACTER * (data[1:] >> 6 == 0b10)
    padding = np.full(radius, _INSIDE_CHARACTER)
    minima = _window_minima(np.concatenate([padding, rank, padding]), radius)
    is_boundary = (
        (rank <= minima[: len(rank)])
        & (rank <= minima[radius + 1 :])
        & (rank < _INSIDE_CHARACTER)
    )
    return np.array(
        [0, *_enforce_min_spacing(np.flatnonzero(is_boundary) + 1, radius), len(text)]
        if text
        else [0]
    )


def _chunk_texts(texts: pa.Array, radius: int) -> pa.Array:
    """Chunk each text, returning each chunk's digest halves, code point offsets and within-text duplicate flag."""
    digests = bytearray()
    starts = []
    ends = []
    duplicate_flags = []
    for value in texts:
        text = value.as_py()
        offsets = find_chunk_boundaries(text, radius)
        doc_digests = [
            xxh3_128_digest(text[start:end])
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
        first_indices = {}
        duplicate_flags += [
            first_indices.setdefault(digest, i) != i
            for i, digest in enumerate(doc_digests)
        ]
        digests += b"".join(doc_digests)
        offsets -= np.searchsorted(
            np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10), offsets
        )
        starts.append(offsets[:-1])
        ends.append(offsets[1:])
    digest_halves = np.frombuffer(digests, np.int64)
    offset_arrays = [
        np.concatenate(part, dtype=np.int32, casting="unsafe")
        for part in (starts, ends)
    ]
    fields = [
        digest_halves[0::2],
        digest_halves[1::2],
        *offset_arrays,
        pa.array(duplicate_flags, pa.bool_()),
    ]
    chunks = pa.StructArray.from_arrays(
        fields, ["high", "low", "start", "end", "again"]
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, starts)], dtype=np.int32), chunks
    )


def _text_key() -> Column:
    """Hash the text to distinguish rows with the same `doc_id`."""
    return F.hash(text_or_empty()).alias("text_key")


def _find_duplicate_chunks(docs: DataFrame, radius: int) -> DataFrame:
    """Return the chunks that also occur earlier in the same text or in a document with a smaller id."""

    @F.arrow_udf(_CHUNKS_SCHEMA)
    def chunk_udf(texts: pa.Array) -> pa.Array:
        return _chunk_texts(texts, radius)

    ship_package_to_workers(docs.sparkSession)
    chunked_docs = docs.select(
        "doc_id", _text_key(), chunk_udf(text_or_empty().cast("binary")).alias("chunks")
    )
    chunks = materialize(
        chunked_docs.select("doc_id", "text_key", F.inline_outer("chunks")), "chunks"
    )
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    first_in_doc = chunks.filter(~F.col("again"))
    id_ranges = first_in_doc.groupBy("high", "low").agg(
        F.min(doc_order).alias("owner"), F.max(doc_order).alias("youngest")
    )
    shared = materialize(
        id_ranges.filter(F.col("owner") < F.col("youngest")).drop("youngest"),
        "shared_chunks",
    )
    cross_doc_dups = (
        skew_join(first_in_doc, shared, ["high", "low"])
        .filter(doc_order > F.col("owner"))
        .drop("owner")
    )
    return cross_doc_dups.unionByName(chunks.filter("again"))


def _merge_adjacent_chunks(duplicate_chunks: DataFrame, min_span: int) -> DataFrame:
    """Merge each text's adjacent duplicate chunks into `spans`. A span starts where no chunk ends, and vice versa."""
    starts = F.collect_set("start")
    ends = F.collect_set("end")
    merged_spans = F.zip_with(
        F.sort_array(F.array_except(starts, ends)),
        F.sort_array(F.array_except(ends, starts)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    spans = F.filter(merged_spans, lambda span: span["end"] - span["start"] >= min_span)
    return (
        duplicate_chunks.groupBy("doc_id", "text_key")
        .agg(spans.alias("spans"))
        .filter(F.size("spans") > 0)
    )


def remove_repeated_passages(
    docs: DataFrame, radius: int = RADIUS, min_span: int = MIN_SPAN
) -> DataFrame:
    """Remove duplicate passages from each row's `text` and record their original offsets in `removed_spans`.

    Spans have a `start` and an exclusive `end` in code points. Any existing `removed_spans` column is overwritten.
    The first occurrence of a passage is kept: the leftmost one in the document with the smallest integer id, nulls
    last. A few words also remain at each end of a duplicate, where a chunk overlaps the surrounding text.

    Rows with the same id are treated as versions of one document and are not deduplicated against each other, so
    duplicate rows get the same result. Null and empty texts are unchanged, and long texts are chunked without
    truncation. Other columns pass through, and empty input produces empty output.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "repeated_spans")
    with scratch_scope(), short_lived_shuffles(spark):
        snapshot = Snapshot.write(
            _merge_adjacent_chunks(_find_duplicate_chunks(docs, radius), min_span),
            folder,
        )
    spans_df = snapshot.read(spark).toDF("found_id", "found_key", "spans")
    row_bytes = spans_df.agg(
        F.zeroifnull(F.ceil(F.avg(32 * (F.size("spans") + 1))))
    ).first()[0]

    keyed_docs = docs.select(F.struct("*").alias("row"), _text_key())
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("found_id")) & (
        F.col("text_key") == F.col("found_key")
    )
    joined_df = join_to_corpus(
        keyed_docs, spans_df, join_condition, "left", snapshot.row_count, row_bytes
    )
    cleaned_row = F.col("row").withField(
        "text", replace_spans(F.col("row.text"), F.col("spans"), "")
    )
    output_row = cleaned_row.withField("removed_spans", F.coalesce("spans", F.array()))
    return joined_df.select(output_row.alias("row")).select("row.*")
