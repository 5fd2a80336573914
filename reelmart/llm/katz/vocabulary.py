"""Tokenize documents and encode them as word ids, using a vocabulary stored as a regular table.

Documents are processed in blocks of about a million words. Only a block's distinct words are packed and sent to their
vocabulary shard, so even the most common word is shuffled just once per block. Ids are assigned by descending count,
so common words take one byte and a word's count can be derived from its id.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmart.llm.katz import parcels
from reelmart.llm.text import text_or_empty
from reelmart.operators.numbering import number_rows
from reelmart.storage.scratch import materialize

# Marks the end of every document and also pads its start. It cannot collide with a word, as words are never empty.
END_TOKEN = b""
UNKNOWN_ID = 0

BLOCK_BYTES = 6 * 2**20
# A document number is the block number followed by this many bits for the document's index within the block.
DOC_INDEX_BITS = 13

# Approximate maximum number of vocabulary words that one lookup task holds.
_SHARD_WORDS = 500_000
_ENCODED_BLOCK_SCHEMA = "block long, doc_ids array<long>, learn array<boolean>, lengths array<long>, tokens array<binary>"


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded word counts in descending order: `words[i]` words each occur `counts[i]` times.

    A corpus of N tokens has at most sqrt(2N) distinct counts.
    """

    counts: list[int]
    words: list[int]
    end_id: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "WordCounts":
        end_id = F.max(
            F.when(F.col("word") == F.lit(END_TOKEN), F.col("id")).otherwise(UNKNOWN_ID)
        )
        histogram = sorted(
            vocabulary.groupBy("count").agg(F.count("*"), end_id).collect(),
            reverse=True,
        )
        counts, num_words, end_ids = (
            np.array(histogram, np.int64).reshape(-1, 3).T.tolist()
        )
        return cls(counts, num_words, max(end_ids, default=UNKNOWN_ID))

    @cached_property
    def tokens(self) -> int:
        return sum(
            frequency * num_words
            for frequency, num_words in zip(self.counts, self.words)
        )

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        return np.cumsum([UNKNOWN_ID, *self.words]), np.array([0, *self.counts])

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        last_ids, counts = self._steps
        return counts[np.searchsorted(last_ids, ids)]


class Block:
    """The tokens of one encoded block."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.learn = row["learn"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        (self.tokens,) = parcels.unpack(row["tokens"])

    def document_numbers(self) -> np.ndarray:
        return np.repeat(
            (self.number << DOC_INDEX_BITS) + np.arange(len(self.lengths)), self.lengths
        )

    def is_learned(self) -> np.ndarray:
        return np.repeat(self.learn.to_numpy(zero_copy_only=False), self.lengths)

    def ngrams(self, order: int) -> np.ndarray:
        """Return the n-gram ending at each token, one row per word. Documents are left-padded with the end token."""
        rows = [self.tokens]
        for _ in range(order - 1):
            rows.insert(0, np.roll(rows[0], 1))
            rows[0][self.starts] = self.tokens[-1]
        return np.array(rows)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        Block(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def _join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds.astype(np.int32), words), b" "
    )


def _split_words(
    joined_words: pa.Array | pa.ChunkedArray,
) -> pa.Array | pa.ChunkedArray:
    return pc.list_flatten(pc.split_pattern(joined_words, " "))


def _split_block(docs: pa.RecordBatch, block_number: int) -> pa.RecordBatch:
    # With trailing whitespace, a text splits into its words plus a final empty string, which is the end token.
    terminated_texts = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(docs["text"].cast(pa.string()), "", " ")
    )
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(terminated_texts))
    encoded = tokenized.flatten().view(pa.binary()).dictionary_encode()
    tokens = encoded.indices.to_numpy()
    lengths = tokenized.value_lengths().cast(pa.int64())
    is_training = np.repeat(docs["learn"].to_numpy(zero_copy_only=False), lengths)
    counts = np.bincount(tokens[is_training], minlength=len(encoded.dictionary))

    def wrap_in_list(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "block": [block_number],
            "doc_ids": wrap_in_list(docs["doc_id"]),
            "learn": wrap_in_list(docs["learn"]),
            "lengths": wrap_in_list(lengths),
            "tokens": parcels.pack([tokens]),
            "words": _join_words(encoded.dictionary, np.array([0, len(counts)])),
            "counts": parcels.pack([counts]),
        }
    )


def _split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition = TaskContext.get().partitionId()
    # The Cantor pairing function gives each block a small unique number without knowing other tasks' block counts.
    block_numbers = (
        (partition + index) * (partition + index + 1) // 2 + index for index in count()
    )
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]), BLOCK_BYTES >> DOC_INDEX_BITS
        )
        starts = parcels.run_starts(np.cumsum(sizes) // BLOCK_BYTES)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield _split_block(batch[start:end], next(block_numbers))


def split_into_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into blocks, each dictionary-encoded by its own `words`, with `counts` from training rows."""
    input_df = docs.select(
        F.col("doc_id").cast("long"), is_training.eqNullSafe(True), text_or_empty()
    )
    schema = f"{_ENCODED_BLOCK_SCHEMA}, words binary, counts array<binary>"
    return input_df.toDF("doc_id", "learn", "text").mapInArrow(_split_partition, schema)


def _group_words_by_shard(blocks: DataFrame, num_shards: int) -> GroupedData:
    """Shard `words` by CRC32, packing each word with its block number and its index and count within that block."""

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            words, (counts,) = _split_words(block["words"]), parcels.unpack(
                block["counts"]
            )
            keys = (
                np.fromiter(
                    map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64
                )
                % num_shards
            )
            indices = parcels.argsort_keys(keys)
            table = np.array(
                [
                    np.full(len(words), block["block"][0].as_py()),
                    indices,
                    counts[indices],
                ]
            )
            bounds = np.append(parcels.run_starts(keys[indices]), len(words))
            yield parcels.pack_by_key(keys[indices], table).append_column(
                "words", _join_words(words.take(indices), bounds)
            )

    return (
        blocks.select("block", "words", "counts")
        .mapInArrow(route_to_shards, f"{parcels.SCHEMA}, words binary")
        .groupBy("key")
    )


def _sum_word_counts(received: pa.Table) -> pa.Table:
    *_, counts = parcels.unpack(received["columns"])
    training_words = pa.table(
        {"word": _split_words(received["words"]), "count": counts}
    ).filter(counts > 0)
    return (
        training_words.group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns(["word", "count"])
    )


def count_words(blocks: DataFrame) -> DataFrame:
    """Build the vocabulary: each training `word` with its `count` and one-based `id`."""
    counts_df = _group_words_by_shard(blocks, max(blocks.count(), 1)).applyInArrow(
        _sum_word_counts, "word binary, count long"
    )
    return number_rows(
        materialize(counts_df, "word_counts"),
        [F.desc("count"), "word"],
        "id",
        after=UNKNOWN_ID,
    )


def _look_up(received: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Return each word's block-local index and vocabulary id as packed rows keyed by block."""
    block_numbers, indices, _ = (
        parcels.unpack(received["columns"])
        if len(received)
        else np.empty((3, 0), np.int64)
    )
    ids = (
        vocabulary["id"]
        .take(pc.index_in(_split_words(received["words"]), vocabulary["word"]))
        .fill_null(UNKNOWN_ID)
    )
    return pa.table(
        parcels.pack_by_key(block_numbers, np.array([indices, ids.to_numpy()]))
    )


def _remap_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    (tokens,), (indices, word_ids) = parcels.unpack(block["tokens"]), parcels.unpack(
        answers["columns"]
    )
    id_map = np.empty_like(word_ids)
    id_map[indices] = word_ids
    return block.drop_columns("tokens").append_column(
        "tokens", parcels.pack([id_map[tokens]])
    )


def encode(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each block's local token indices with vocabulary ids."""
    num_shards = max(blocks.count(), vocabulary.count() // _SHARD_WORDS, 1)
    vocabulary_shards = vocabulary.select(
        (F.crc32("word") % num_shards).alias("shard"), "word", "id"
    ).groupBy("shard")
    word_ids_df = (
        _group_words_by_shard(blocks, num_shards)
        .cogroup(vocabulary_shards)
        .applyInArrow(_look_up, parcels.SCHEMA)
    )
    cogrouped = (
        blocks.drop("words", "counts")
        .groupBy("block")
        .cogroup(word_ids_df.groupBy("key"))
    )
    return cogrouped.applyInArrow(_remap_token_ids, _ENCODED_BLOCK_SCHEMA)
