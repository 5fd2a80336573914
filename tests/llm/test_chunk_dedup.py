import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.chunk_dedup import (
    GEAR_TABLE,
    MIN_SPAN,
    RADIUS,
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.support import (
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_rows_equal, get_sample_dir


def split_into_chunks(text: str) -> list[str]:
    data = text.encode()
    return [
        data[start:end].decode() for start, end in pairwise(find_chunk_boundaries(data))
    ]


def reference_deduplicate_chunks(rows: list[tuple]) -> list[tuple]:
    """Deduplicate chunks sequentially in doc_id order and return (doc_id, text, removed_spans) for each row."""
    texts_by_id = defaultdict(list)
    for doc_id, text in rows:
        texts_by_id[doc_id].append(text)
    seen_chunks, deduped_rows = set(), []
    for doc_id in sorted(texts_by_id, key=lambda key: (key is None, key or 0)):
        for text in texts_by_id[doc_id]:
            seen_in_doc, duplicate_mask = set(), ""
            for chunk in split_into_chunks(text or ""):
                duplicate_mask += (
                    "x" if chunk in seen_chunks or chunk in seen_in_doc else "-"
                ) * len(chunk)
                seen_in_doc.add(chunk)
            spans = [
                match.span()
                for match in re.finditer(f"x{{{MIN_SPAN},}}", duplicate_mask)
            ]
            for start, end in reversed(spans):
                text = text[:start] + text[end:]
            deduped_rows.append((doc_id, text, spans))
        seen_chunks.update(
            chunk
            for text in texts_by_id[doc_id]
            for chunk in split_into_chunks(text or "")
        )
    return deduped_rows


@given(st.binary(max_size=200))
def test_gear_hashes_match_bytewise_rolling_hash(data):
    expected_hashes = [0]
    for byte in data:
        expected_hashes.append(
            ((expected_hashes[-1] << 1) + int(GEAR_TABLE[byte])) % 2**16
        )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected_hashes[1:]


@given(st.lists(st.text(), max_size=30).map(" ".join))
def test_chunking_is_lossless_and_respects_character_boundaries(text):
    chunks = split_into_chunks(text)
    assert "".join(chunks) == text and all(chunks)
    assert all(len(chunk.encode()) > RADIUS for chunk in chunks[1:-1])


def test_insertion_changes_only_nearby_chunks():
    text = generate_prose(1, 2_000)
    for offset in range(0, len(text), 997):
        assert (
            len(
                set(split_into_chunks(text))
                - set(split_into_chunks(f"{text[:offset]}inserted{text[offset:]}"))
            )
            <= 4
        )
    assert 1.5 * RADIUS < len(text) / len(split_into_chunks(text)) < 3 * RADIUS


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_dedup_matches_sequential_reference(
    spark, monkeypatch, as_if_large, broadcast_bytes
):
    monkeypatch.setattr("reelmart.llm.execution.BROADCAST_BYTES", broadcast_bytes)
    passage = f"😀 {generate_prose(2, 70)} é"
    texts = [
        f"{generate_prose(seed, seed)} {passage} {generate_prose(-seed, 40)}"
        for seed in range(10, 40)
    ]
    texts += [
        generate_prose(3, 60) * 3,
        f"{generate_prose(4, 60_000)} {passage}",
        "ab" * 5_000,
        "ab" * 5_000,
        texts[4],
    ]
    rows = with_edge_case_rows(texts)
    deduped_rows = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = reference_deduplicate_chunks(rows)
    assert_rows_equal(
        [
            (row.doc_id, row.text, [tuple(span) for span in row.removed_spans])
            for row in deduped_rows
        ],
        expected,
    )
    assert {row.doc_id for row in deduped_rows if passage in (row.text or "")} == {0}
    assert {row.spans for row in deduped_rows} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_flags_long_repeats_without_false_positives(spark):
    rows = sorted(read_sample_rows("documents", "doc_id", "text", scale="sf0.01"))

    def find_docs_with_repeats(ngram_size: int) -> set[int]:
        """Return the IDs of documents containing a word n-gram that occurs earlier in the corpus."""
        first_occurrences, doc_ids = {}, set()
        for doc_id, text in rows:
            words = words_of(text)
            for start in range(len(words) - ngram_size + 1):
                ngram_hash = hash(tuple(words[start : start + ngram_size]))
                if first_occurrences.setdefault(ngram_hash, (doc_id, start)) < (
                    doc_id,
                    start,
                ):
                    doc_ids.add(doc_id)
        return doc_ids

    result = queries.passage_dedup(spark, get_sample_dir("sf0.01")).collect()
    text_by_id = dict(rows)
    assert len(result) == len(rows)
    assert all(
        len(row.text) + row.removed_chars == len(text_by_id[row.doc_id])
        for row in result
    )
    flagged_ids = {row.doc_id for row in result if row.has_repeats}
    long_repeat_ids = find_docs_with_repeats(51)
    assert len(long_repeat_ids) > 100 and long_repeat_ids <= flagged_ids
    assert flagged_ids <= find_docs_with_repeats(5)
