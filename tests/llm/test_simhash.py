import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmart.llm import queries
from reelmart.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    tokenize_lowercase,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, get_sample_dir


def reference_fingerprint(text: str | None) -> int:
    words = tokenize_lowercase(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_duplicate_groups(rows: list[tuple]) -> list[list[tuple]]:
    """Return connected components as lists of (doc_id, text, fingerprint), using brute-force comparison."""
    groups = []
    for doc_id, text in rows:
        fingerprint = reference_fingerprint(text)
        matching_groups = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= 2 for _, _, other in group)
        ]
        groups = [
            *[group for group in groups if group not in matching_groups],
            sum(matching_groups, [(doc_id, text, fingerprint)]),
        ]
    return groups


def get_min_id_member(group: list[tuple]) -> tuple:
    return min(group, key=lambda member: (member[0] is None, member[0] or 0))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build rows that include a text extended word by word: adjacent versions are near-duplicates, the endpoints are not."""
    return with_edge_case_rows(
        [
            *[generate_prose(1, 400 + step) for step in range(40)],
            generate_prose(1, 400).upper(),
            generate_prose(2, 20_000),
        ]
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 64), (2, 4), (3, 20), (0, 64)]
)
def test_finds_all_near_duplicate_pairs_regardless_of_bucket_size(
    spark, max_distance, max_bucket
):
    rng = random.Random(3)
    base_fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_ranges = [range(64), range(57, 64)]
    bit_flips = [
        rng.sample(rng.choice(bit_ranges), rng.randrange(5)) for _ in range(900)
    ]
    fingerprints = {
        rng.choice(base_fingerprints) ^ sum(1 << bit for bit in bits)
        for bits in bit_flips
    }
    sorted_fingerprints = sorted(map(signed, fingerprints))
    expected = [
        (a, b)
        for a, b in combinations(sorted_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in sorted_fingerprints * 2], "fingerprint long"
    )
    assert_rows_equal(
        find_near_duplicate_pairs(fingerprints_df, max_distance, max_bucket), expected
    )


def test_near_duplicates_are_grouped_transitively(spark, rows):
    groups = reference_duplicate_groups(rows)
    assert any(
        (a[2] ^ b[2]).bit_count() > 2
        for group in groups
        for a, b in combinations(group, 2)
    )
    expected = [
        (doc_id, signed(fingerprint), get_min_id_member(group)[0])
        for group in groups
        for doc_id, _, fingerprint in group
    ]
    assert_rows_equal(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows))),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_dedup_keeps_exactly_one_row_per_group(
    spark, rows, monkeypatch, as_if_large, broadcast_bytes
):
    monkeypatch.setattr("reelmart.llm.execution.BROADCAST_BYTES", broadcast_bytes)
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (*get_min_id_member(group)[:2], "extra")
        for group in reference_duplicate_groups(rows)
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text", "group"), expected)


def test_exact_duplicates_do_not_cause_pair_explosion(spark):
    docs = spark.range(100_000).select(
        F.col("id").alias("doc_id"), F.lit("all the same words").alias("text")
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs).groupBy("component_id").count(), [(0, 100_000)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_formats_fingerprints_as_hex(spark):
    groups = reference_duplicate_groups(read_sample_rows("documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_id_member(group)[0])
        for group in groups
        for doc_id, _, fingerprint in group
    ]
    assert_rows_equal(
        queries.simhash_groups(spark, get_sample_dir("sf0.001")), expected
    )
