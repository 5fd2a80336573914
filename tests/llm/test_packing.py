import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.llm import queries, tokenizing
from reelmart.llm.packing import assemble_sequences, pack_pieces, plan_layouts
from reelmart.llm.tokenizing import tokenize_into_pieces
from tests.llm.support import (
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, get_partition_sizes, get_sample_dir


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_pieces(
    rows: list[tuple], tokenizer_path: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def reference_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Bin-pack pieces one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large_lengths:
        seq_lengths.append(large_lengths.pop())
        if paired_length := max(
            (
                length
                for length in large_lengths
                if seq_lengths[-1] + length <= capacity
            ),
            default=0,
        ):
            large_lengths.remove(paired_length)
            seq_lengths[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (
                seq_length
                for seq_length in seq_lengths
                if seq_length + length <= capacity
            ),
            default=0,
        ):
            seq_lengths.remove(best_fit)
        seq_lengths.append(best_fit + length)
    return sorted(seq_lengths)


def validate_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sorted lengths."""
    pieces_by_sequence = defaultdict(list)
    for row in packed_rows:
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    seq_lengths = []
    for offsets, lengths in (
        zip(*sorted(pieces)) for pieces in pieces_by_sequence.values()
    ):
        *expected_offsets, seq_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and seq_length <= capacity
        seq_lengths.append(seq_length)
    assert sorted(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    return sorted(seq_lengths)


@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    layouts = plan_layouts(Counter(lengths), 30)
    packed_lengths = [
        length
        for layout in layouts
        for length, count in layout.content
        for _ in range(count * layout.sequences)
    ]
    assert sorted(packed_lengths) == sorted(lengths)
    assert sorted(
        30 - layout.gap for layout in layouts for _ in range(layout.sequences)
    ) == reference_sequence_lengths(lengths, 30)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    assert (
        len(
            plan_layouts(
                {length: 10**12 // (length + 99) for length in range(1, 2049)}, 2048
            )
        )
        < 3 * 2048
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(5)
    fragments = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "\u3000",
        "\u180e",
        "'s",
        "'",
        "word",
        "7",
        "!",
    ]
    texts = [
        "".join(rng.choices([*fragments, "😀", "<|endoftext|>"], k=rng.randrange(30)))
        for _ in range(1_500)
    ]
    rows = with_edge_case_rows(
        [*texts, " a" * 15, " a" * 16, " a" * 31, generate_prose(1, 20_000)]
    )
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        get_tokenizer_path(name),
        16,
        end_id=0,
    )
    assert_rows_equal(pieces_df, reference_pieces(rows, get_tokenizer_path(name), 16))


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 40)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = tokenizing._CachingEncoder(tokenizer.to_str())
    whitespace_texts = [
        f"a {space}{space}  b{space}\n\n"
        for space in map(chr, range(0x3001))
        if space.isspace()
    ]
    for texts in (
        [""],
        ["", "a", ""],
        ["a b"],
        [generate_prose(2, 900)] * 2,
        whitespace_texts,
        [generate_prose(2, 950)],
    ):
        actual = [
            np.frombuffer(token_ids, "<u4").tolist()
            for token_ids in encoder.encode(pa.array(texts, pa.binary()))
        ]
        assert actual == [tokenizer.encode(text).ids for text in texts]
    assert len(encoder.remembered) == 40


def test_assembled_sequences_unpack_to_original_pieces(spark):
    rows = with_edge_case_rows([generate_prose(seed, seed) for seed in range(60)])
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_into_pieces(documents(spark, rows), get_tokenizer_path(), 64, 0)
        ),
        64,
    )
    expected = reference_pieces(rows, get_tokenizer_path(), 64)
    assert validate_sequence_lengths(
        packed_df.collect(), 64
    ) == reference_sequence_lengths([piece[3] for piece in expected], 64)
    unpacked = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], 64]
        )
    ]
    assert_rows_equal(unpacked, [(piece[0], piece[-1]) for piece in expected])


def test_equal_length_pieces_are_distributed_across_partitions(spark, as_if_large):
    packed_df = pack_pieces(spark.range(90_000).withColumn("length", F.lit(7)), 21)
    assert max(get_partition_sizes(packed_df)) < 30_000
    assert_rows_equal(
        packed_df.groupBy("offset").agg(F.count_distinct("sequence_id")),
        [(offset, 30_000) for offset in (0, 7, 14)],
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert queries.packing_layout(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(None,), (0,), (9,), (8,)], "length long"), 8
        )


def test_query_packs_within_one_percent_of_optimal(spark):
    packed_rows = queries.packed_sequences(spark, get_sample_dir("sf0.01")).collect()
    expected = reference_pieces(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.01"),
        get_tokenizer_path(),
        2048,
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    seq_lengths = validate_sequence_lengths(packed_rows, 2048)
    assert len(seq_lengths) <= 1.01 * math.ceil(sum(seq_lengths) / 2048)
