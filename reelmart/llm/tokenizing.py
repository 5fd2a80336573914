"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.llm.execution import ship_package_to_workers
from reelmart.llm.text import text_or_empty

ID_BYTES = 4

# Per-worker cache limits: number of words and bytes per word. Common words appear before the cache fills up.
_REMEMBERED_WORDS = 800_000
_LONGEST_REMEMBERED = 32
_DOCUMENTS_AT_ONCE = 2_048
_WORDS_AT_ONCE = 256


def _tokenizes_words_independently(definition: dict) -> bool:
    """Return whether the tokenizer always splits where whitespace follows a word and encodes each side separately."""
    splitter = definition["pre_tokenizer"] or {}
    is_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    has_cross_word_tokens = any(
        token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in definition["added_tokens"]
    )
    return (
        is_byte_level and not has_cross_word_tokens and definition["normalizer"] is None
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, including leading whitespace, and the index of each text's first word."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), b"")[
        0
    ].as_buffer()
    data = np.frombuffer(joined, np.uint8)
    text_starts = np.cumsum([0, *pc.binary_length(texts).to_numpy()])
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    after_word = (
        (data[2:-1] > 0x20)
        & (data[1:-2] != 0xC2)
        & ((data[:-3] < 0xE1) | (data[:-3] > 0xE3))
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[3:-1] = after_word & ((data[3:] == ord(" ")) | (data[3:] == ord("\n")))
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), joined]
    )
    return words, np.searchsorted(starts, text_starts).astype(np.int32)


class _CachingEncoder:
    """A tokenizer wrapper that encodes each distinct word once per batch and skips words that are already cached."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _tokenizes_words_independently(
            json.loads(self._tokenizer.to_str())
        )
        self.remembered: dict[bytes, bytes] = {}

    def _tokenize(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        token_ids = list(map(self.remembered.get, words))
        for miss_indices in batched(
            [i for i, ids in enumerate(token_ids) if ids is None], _WORDS_AT_ONCE
        ):
            for i, ids in zip(
                miss_indices, self._tokenize([words[i] for i in miss_indices])
            ):
                token_ids[i] = ids
                if (
                    len(self.remembered) < _REMEMBERED_WORDS
                    and len(words[i]) <= _LONGEST_REMEMBERED
                ):
                    self.remembered[words[i]] = ids
        return token_ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [ids for text in texts for ids in self._tokenize([text.as_py()])]
        words, text_starts = _split_into_words(texts.cast(pa.binary()))
        dict_encoded = words.dictionary_encode()
        ids = pa.array(
            self._look_up(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(text_starts, ids.take(dict_encoded.indices)), b""
        ).to_pylist()


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> _CachingEncoder:
    # Spark already runs one task per core, so tokenizer-level parallelism brings no benefit.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)


def _tokenize_batch(
    docs: pa.RecordBatch, encoder: _CachingEncoder, max_length: int, end_id: int
) -> pa.RecordBatch:
    piece_metadata = []
    piece_bytes = []
    end_id_bytes = array("I", [end_id]).tobytes()
    for row, ids in enumerate(encoder.encode(docs["text"])):
        ids += end_id_bytes
        num_tokens = len(ids) // ID_BYTES
        for piece, end in enumerate(
            range(num_tokens % max_length or max_length, num_tokens + 1, max_length)
        ):
            start = max(end - max_length, 0)
            piece_metadata.append((row, piece, start, end - start))
            piece_bytes.append(ids[start * ID_BYTES : end * ID_BYTES])
    rows, pieces, starts, lengths = np.array(piece_metadata, np.int64).T
    columns = [
        docs["doc_id"].take(rows),
        pieces.astype(np.int32),
        starts,
        lengths,
        pa.array(piece_bytes, pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id` and split into pieces of `max_length` tokens, with the remainder first.

    Each row has the integer `doc_id`, the zero-based `piece` index, its `start` offset in tokens, its `length` and its
    `ids` as unsigned little-endian 32-bit integers. `tokenizer_file` is in the format of the tokenizers library and
    only needs to exist on the driver.

    A null or empty text produces one piece containing only `end_id`. Rows with null or duplicate ids are processed like
    any other. Other columns are not read, and empty input returns no rows.
    """
    spark = docs.sparkSession
    ship_package_to_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _get_worker_encoder(definition.value)
            for offset in range(0, len(batch), _DOCUMENTS_AT_ONCE):
                yield _tokenize_batch(
                    batch.slice(offset, _DOCUMENTS_AT_ONCE), encoder, max_length, end_id
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
