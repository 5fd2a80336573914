"""Check that PageRank has low shuffle volume per iteration and that scores are independent of block partitioning."""

import random
from collections import Counter

import pytest

from reelmart import session
from reelmart.network import reach
from reelmart.operators import graph
from reelmart.sources.catalogue import Catalogue
from reelmart.storage.scratch import materialize, write_scratch
from tests.support import (
    assert_rows_equal,
    get_partition_sizes,
    collect_rows,
    write_tables,
)


def _get_shuffle_bytes_written(plan) -> int:
    """Return the total shuffle bytes written by all exchanges in an executed plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _get_shuffle_bytes_written(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _get_shuffle_bytes_written(plan.plan())
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value() if name == "Exchange" else 0
    )
    children = plan.children()
    return node_bytes + sum(
        _get_shuffle_bytes_written(children.apply(i)) for i in range(children.size())
    )


def _reference_pagerank(
    pairs: list[tuple], iterations: int, damping: float
) -> list[tuple]:
    edges = [(("group", group), ("member", member)) for group, member in pairs]
    edges += [(dst, src) for src, dst in edges]
    degrees = Counter(src for src, _ in edges)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(iterations):
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += scores[src] / degrees[src]
        scores = {
            node: (1 - damping) / len(degrees) + damping * total
            for node, total in contributions.items()
        }
    return [
        (name, degree, scores[side, name])
        for (side, name), degree in degrees.items()
        if side == "member"
    ]


def test_iteration_shuffles_less_than_one_double_per_edge(
    spark, as_if_large, monkeypatch
):
    credits_df = spark.range(200_000).selectExpr(
        "concat('m', id div 7)", "concat('p', pmod(xxhash64(id), 30000))"
    )
    memberships_df = credits_df.toDF("group", "member").distinct()
    shuffle_bytes = []

    def materialize_spy(df, label):
        df.collect()
        shuffle_bytes.append(
            _get_shuffle_bytes_written(df._jdf.queryExecution().executedPlan())
        )
        return materialize(df, label)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    graph.pagerank(memberships_df, 8)
    assert 0 < sum(shuffle_bytes) / 8 / memberships_df.count() < 8


def test_block_sizes_are_bounded_with_high_degree_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_EDGES", 1_000)
    pairs = [
        pair
        for i in range(6_000)
        for pair in ((f"m{i}", "everyone"), ("giant", f"p{i}"))
    ]
    snapshots = {}
    monkeypatch.setattr(
        graph,
        "write_scratch",
        lambda df, name: snapshots.setdefault(name, write_scratch(df, name)),
    )
    scores_df = graph.pagerank(
        spark.createDataFrame(pairs, "group string, member string"), 2
    )
    assert_rows_equal(scores_df, _reference_pagerank(pairs, 2, 0.85))
    block_sizes = [
        size
        for (size,) in collect_rows(
            snapshots["blocks"].read(spark).selectExpr("length(nodes) div 4")
        )
    ]
    assert len(block_sizes) == 2 * 12
    assert max(block_sizes) <= 1_000


@pytest.mark.parametrize(
    ("iterations", "block_edges"), [(0, 1_000), (1, 20), (5, 50), (6, 1_000)]
)
def test_scores_are_independent_of_block_size(
    spark, monkeypatch, iterations, block_edges
):
    monkeypatch.setattr(graph, "BLOCK_EDGES", block_edges)
    rng = random.Random(6)
    pairs = sorted(
        {
            (rng.randrange(rng.choice([3, 40])), rng.randrange(rng.choice([3, 60])))
            for _ in range(300)
        }
    )
    scores_df = graph.pagerank(
        spark.createDataFrame(pairs, "group long, member int"),
        iterations,
        0.7,
        list_length=3,
    )
    assert scores_df.dtypes == [
        ("member", "int"),
        ("degree", "bigint"),
        ("score", "double"),
    ]
    assert_rows_equal(scores_df, _reference_pagerank(pairs, iterations, 0.7))


@pytest.mark.parametrize(
    ("pairs", "expected"), [([], []), ([("", "")], [("", 1, 0.5)])]
)
def test_handles_fewer_nodes_than_blocks(spark, pairs, expected):
    assert_rows_equal(
        graph.pagerank(spark.createDataFrame(pairs, "group string, member string"), 3),
        expected,
    )


def test_shuffle_bytes_per_edge_do_not_grow_with_graph_size(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    monkeypatch.setattr(session, "LEAST_ROWS_PER_TASK", 1)
    monkeypatch.setattr(graph, "BLOCK_EDGES", 5_000)
    shuffle_bytes = []

    def materialize_spy(df, label):
        df.collect()
        shuffle_bytes.append(
            _get_shuffle_bytes_written(df._jdf.queryExecution().executedPlan())
        )
        return materialize(df, label)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    for num_edges in (30_000, 180_000):
        credits_df = spark.range(num_edges).selectExpr(
            "id div 7", f"pmod(xxhash64(id), {num_edges // 6})"
        )
        graph.pagerank(credits_df.toDF("group", "member").distinct(), 4)
    small_graph_bytes, large_graph_bytes = shuffle_bytes
    assert 0 < large_graph_bytes <= 6 * small_graph_bytes


def test_scores_are_unaffected_by_deep_sharding_and_empty_blocks(spark, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_EDGES", 1)
    pairs = [
        (group, member)
        for group in ("", "a", "É")
        for member in ("", "a", "A", "é", None)
    ][2:]
    scores_df = graph.pagerank(
        spark.createDataFrame(pairs, "group string, member string"), 5, list_length=1
    )
    assert_rows_equal(scores_df, _reference_pagerank(pairs, 5, 0.85))


def test_credit_deduplication_partition_sizes_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "MOST_ROWS_PER_TASK", 1_000)
    pairs = [(f"m{i // 7}", f"p{i % 5_000}") for i in range(40_000)]
    duplicates = pairs[:1] * (session.LEAST_ROWS_PER_TASK + 1)
    cast = [
        (*pair, "actor") for pair in [*pairs, *duplicates, ("m1", None), (None, "p1")]
    ]
    data_dir = write_tables(
        tmp_path, {"role_mapping_staging": cast, "director_mapping_staging": pairs[::9]}
    )
    memberships_df = reach._get_distinct_memberships(Catalogue.read(spark, data_dir))
    assert_rows_equal(memberships_df, pairs)
    assert max(get_partition_sizes(memberships_df)) <= 3_000
