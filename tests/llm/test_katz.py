"""Tests that the sharded Katz backoff model matches an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.katz import KatzModel, fit_and_score, parcels
from reelmart.llm.katz.tables import OrderMetadata, Sharding, hash_ngrams
from tests.llm.support import (
    documents,
    tokenize_lowercase,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import collect_rows, get_sample_dir

END, UNKNOWN = "", None


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after: dict[tuple, Counter] = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.ratios = [
            self.good_turing(context_length) for context_length in range(order)
        ]
        self.seen = cache(self.seen)
        self.backoff = cache(self.backoff)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = [END] * (self.order - 1) + tokenize_lowercase(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def good_turing(self, context_length: int) -> dict[int, float]:
        n = Counter(
            count
            for context, counts in self.after.items()
            if len(context) == context_length
            for count in counts.values()
        )
        if 6 * n[6] >= n[1]:
            return {}
        correction = 6 * n[6] / n[1]
        discounts = {
            r: ((r + 1) * n[r + 1] / n[r] / r - correction) / (1 - correction)
            for r in range(1, 6)
            if n[r]
        }
        return {r: discount for r, discount in discounts.items() if 0 < discount < 1}

    def seen(self, context: tuple) -> dict[str, float]:
        counts = self.after.get(context, {})
        discounts = self.ratios[len(context)]
        total = sum(counts.values()) + all(
            count not in discounts for count in counts.values()
        )
        return {
            word: discounts.get(count, 1) * count / total
            for word, count in counts.items()
        }

    def backoff(self, context: tuple) -> float:
        seen_probs = self.seen(context)
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str | None) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def describe(self, text: str | None) -> tuple[int, int, float, float]:
        ngrams = self.events(text)
        unigram_counts = self.after[()]
        smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        return (
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            math.fsum(
                math.log10((unigram_counts[word] + 0.5) / smoothed_total)
                for _, word in ngrams
            ),
            math.fsum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def generate_zipf_texts(seed: int, num_texts: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"w{rank}" for rank in range(5_000)]
    weights = [1 / (rank + 1) for rank in range(5_000)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 60)))
        for _ in range(num_texts)
    ]


def assert_scores(actual: list[tuple], expected: list[tuple]) -> None:
    """Compare scores, allowing for log rounding to 1e-9 per token and order. The third column is a token count."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *[
            sorted(rows, key=lambda row: (str(row[:-2]), row[-1]))
            for rows in (actual, expected)
        ]
    ):
        assert actual_row[:-2] == expected_row[:-2]
        assert actual_row[-2:] == pytest.approx(
            expected_row[-2:], abs=2e-9 * expected_row[2]
        )


def test_reference_probabilities_sum_to_one_per_context():
    model = ReferenceKatzModel(generate_zipf_texts(1, 200) + ["only this"] * 9, 3)
    assert all(model.ratios)
    for context in [
        (END, END),
        ("w0", "w0"),
        ("w1", "w700"),
        ("never", "seen"),
        (END, "only"),
        ("only", "this"),
    ]:
        assert math.fsum(
            model.probability(context, word) for word in [*model.after[()], UNKNOWN]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 10**6), (3, 200), (4, 600)])
def test_scores_match_reference_regardless_of_sharding(
    spark, tmp_path, order, shard_tokens
):
    rows = with_edge_case_rows(
        [
            *generate_zipf_texts(2, 300),
            "hot pair " * 2_000,
            "hot pair " * 5 + "hot w0 hot unheard",
            "w1 hot",
        ]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    model, scores_df = fit_and_score(
        docs, F.col("doc_id") % 4 == 0, str(tmp_path), order, shard_tokens
    )

    train_mask = [doc_id is not None and doc_id % 4 == 0 for doc_id, _ in rows]
    reference = ReferenceKatzModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train], order
    )
    expected = [
        (doc_id, is_train, *reference.describe(text))
        for (doc_id, text), is_train in zip(rows, train_mask)
    ]
    assert_scores(collect_rows(scores_df), expected)
    assert all(
        bool(metadata.frequent_keys) == (order > 2) for metadata in model.directories
    )


def test_saved_model_scores_unseen_and_long_texts(spark, tmp_path):
    train_texts = generate_zipf_texts(3, 100)
    KatzModel.fit(documents(spark, enumerate(train_texts)), str(tmp_path))
    assert (tmp_path / "ngrams/order=3/partition=0").is_dir()

    eval_rows = list(
        enumerate([" ".join(generate_zipf_texts(4, 3_000)), train_texts[0], None])
    )
    scores_df = KatzModel.load(spark, str(tmp_path)).score(documents(spark, eval_rows))
    reference = ReferenceKatzModel(train_texts, 3)
    assert_scores(
        collect_rows(scores_df),
        [(doc_id, *reference.describe(text)) for doc_id, text in eval_rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing was learned")]])
def test_empty_training_set_returns_zero_scores(spark, tmp_path, rows):
    _, scores_df = fit_and_score(documents(spark, rows), F.lit(False), str(tmp_path))
    assert collect_rows(scores_df) == [(1, False, 4, 0, 0.0, 0.0)] * len(rows)


def test_query_excludes_held_out_documents_from_training(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows}
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if not held_out[doc_id]], 3
    )
    scores_by_id = {doc_id: reference.describe(text) for doc_id, text in rows}
    expected = [
        (doc_id, held_out[doc_id], *row[:2], reference.after[()].total(), *row[2:])
        for doc_id, row in scores_by_id.items()
    ]
    assert_scores(
        collect_rows(queries.language_model_scores(spark, get_sample_dir("sf0.001"))),
        expected,
    )


def test_hot_context_and_frequent_ngram_are_distributed_across_shards():
    ngrams = np.array([[7] * 3_000, [*range(1, 1_001), *[9] * 1_000, *[0] * 1_000]])
    sharding = Sharding.of(
        {int(hash_ngrams(ngrams[:1])[0]): 3_000}, tokens=9_000, shard_tokens=300
    )
    metadata = OrderMetadata(
        sharding, [0], [int(hash_ngrams(np.array([[7], [9]]))[0])], [0]
    )
    assert (
        np.bincount(metadata.shards_to_ask(ngrams, salts=np.arange(3_000))).max() <= 300
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 2**63 - 1), st.integers(0, 300)),
        min_size=1,
    )
)
def test_pack_by_key_and_unpack_round_trip(entries):
    keys, *columns = np.array(entries, np.int64).T
    packed = parcels.pack_by_key(keys, np.array(columns))
    assert packed["key"].to_pylist() == sorted(set(keys))
    sorted_entries = sorted(entries, key=lambda entry: entry[0])
    assert list(zip(*parcels.unpack(packed["columns"]))) == [
        entry[1:] for entry in sorted_entries
    ]
