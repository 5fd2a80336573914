import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from reelmart.llm import queries, sql
from reelmart.llm.threshold_search import SortedLists, quantize, top_k_search
from tests.llm.support import assert_matches_corpus_sql, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, get_sample_dir

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_MATRICES = arrays(
    np.int64,
    array_shapes(min_dims=2, max_dims=2, max_side=14),
    elements=st.integers(-2, 2),
)


def reference_top_k(
    query_id: int, vectors: dict[int, list[int]], k: int
) -> list[tuple[int, int]]:
    scores = {
        vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
        for vec_id, vector in vectors.items()
    }
    del scores[query_id]
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]


@given(SMALL_MATRICES, st.integers(1, 5))
def test_early_termination_preserves_results_and_ties(vectors, k):
    rows, scores, _ = SortedLists(vectors).search(vectors, np.arange(len(vectors)), k)
    for query_id in range(len(vectors)):
        expected = reference_top_k(query_id, dict(enumerate(vectors.tolist())), k)
        assert list(zip(rows[query_id], scores[query_id]))[: len(expected)] == expected


def test_prunes_most_vectors_in_low_dimensions():
    vectors = np.random.default_rng(1).normal(0, 1_000, (20_000, 3)).astype(np.int64)
    _, scores, num_scored = SortedLists(vectors).search(
        vectors[:50], np.full(50, -1), 5
    )
    assert (scores == -np.sort(-vectors[:50] @ vectors.T)[:, :5]).all()
    assert num_scored < 0.25 * 50 * len(vectors)


@pytest.mark.parametrize(("shard_vectors", "block_queries"), [(1_000, 1_000), (30, 9)])
def test_results_are_independent_of_shard_and_block_size(
    spark, shard_vectors, block_queries
):
    rng = random.Random(2)
    vectors = {
        key: [3, 3, 3] if key % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)]
        for key in range(-20, 130)
    }
    vectors |= {
        200: [],
        201: [5],
        205: [1, 1, 1, 9],
        210: [2**30 + 1, 1],
        211: [2**30 + 3, 1],
        212: [2**30 + 3, 2],
    }
    edge_cases = [
        (None, [9, 9, 9]),
        (300, None),
        (305, [9, None, 9]),
        (5, vectors[5]),
        (10, [9, 9, 9]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*vectors.items(), *edge_cases], VECTOR_SCHEMA)
    )
    result_df = top_k_search(
        df.filter("vec_id % 5 = 0"), df, 4, shard_vectors, block_queries
    )
    query_ids = [key for key in vectors if key % 5 == 0]
    expected = [
        (key, rank, *hit)
        for key in query_ids
        for rank, hit in enumerate(reference_top_k(key, vectors, 4), 1)
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("extreme", [2**15 - 1, 2**15, -(2**31) - 1])
def test_downcasting_preserves_components_in_parts_sized_by_dimension(
    spark, monkeypatch, extreme
):
    monkeypatch.setattr("reelmart.llm.threshold_search.PART_COMPONENTS", 12)
    vectors = {key: [key % 5 - 2, key % 3, 1] for key in range(20)} | {
        21: [extreme, 0, 1]
    }
    df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    query_ids = range(0, 20, 2)
    expected = [
        (key, rank, *hit)
        for key in query_ids
        for rank, hit in enumerate(reference_top_k(key, vectors, 3), 1)
    ]
    assert_rows_equal(top_k_search(df.filter("vec_id % 2 = 0"), df, 3), expected)


def test_handles_fewer_than_k_vectors(spark):
    df = spark.createDataFrame([(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    assert_rows_equal(top_k_search(df, df, 5), [(1, 1, 2, -6), (2, 1, 1, -6)])
    assert (
        top_k_search(df.limit(0), df, 5).isEmpty()
        and top_k_search(df, df.limit(0), 5).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [
        [0.999, -0.001, 0.0],
        [],
        None,
        [0.5, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert collect_rows(df.select(quantize(F.col("embedding"), 256))) == [
        ([255, -1, 0],),
        ([],),
        *[(None,)] * 5,
    ]


def test_nearest_vectors_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_matches_corpus_sql(
        queries.nearest_vectors(spark, data_dir), data_dir, sql.NEAREST_VECTORS
    )


@pytest.mark.parametrize("magnitude", [1, 1_400, 2**12, 2**24, 2**29])
def test_scores_are_exact_across_magnitudes_and_many_iterations(magnitude):
    rng = np.random.default_rng(3)
    vectors = magnitude * rng.choice([-1, 1], (9_000, 4)) + rng.integers(
        -1, 2, (9_000, 4)
    )
    query_rows = np.arange(0, len(vectors), 30)
    rows, scores, _ = SortedLists(vectors).search(vectors[query_rows], query_rows, 5)
    all_scores = vectors[query_rows] @ vectors.T
    all_scores[np.arange(len(query_rows)), query_rows] = -(2**62)
    expected = np.argsort(-all_scores, kind="stable")[:, :5]
    assert (rows == expected).all() and (
        scores == np.take_along_axis(all_scores, expected, axis=1)
    ).all()
