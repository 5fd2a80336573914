import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.support import (
    documents,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import (
    assert_rows_equal,
    get_partition_sizes,
    get_physical_plan,
    collect_rows,
    get_sample_dir,
)

WEIGHTS = {"hot": 2, "long": 1, None: 1, "absent": 5}


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 160,000, 80,000, 40,000 and 40,000 characters, counting one terminator per document."""
    source_expr = "CASE WHEN id < 16000 THEN 'hot' WHEN id < 20000 THEN 'long' WHEN id < 24000 THEN 'unwanted' END"
    text_expr = "repeat('x', if(source <=> 'long', 19, 9))"
    return spark.range(28_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", f"{text_expr} AS text"
    )


def test_sampling_rates_scale_sources_to_target_shares(docs):
    expected = [
        ("hot", 160_000, 0.5, 1.5),
        ("long", 80_000, 0.25, 1.5),
        (None, 40_000, 0.25, 3.0),
    ]
    assert_rows_equal(
        compute_sampling_rates(docs, WEIGHTS, epochs=1.5),
        [*expected, ("unwanted", 40_000, 0.0, 0.0)],
    )
    shares = dict(collect_rows(compute_sampling_rates(docs).select("source", "share")))
    assert shares["hot"] == pytest.approx(2 * shares[None]) and sum(
        shares.values()
    ) == pytest.approx(1)


def test_copy_counts_are_poisson_distributed_and_match_source_weights(docs):
    mixed_rows = collect_rows(
        mix_sources(docs, WEIGHTS, epochs=1.5).select(
            "source", "doc_id", "copy", F.length("text") + 1
        )
    )
    source_sizes = Counter()
    copy_counts = Counter(
        doc_id for source, doc_id, *_ in mixed_rows if source == "hot"
    )
    for source, *_, size in mixed_rows:
        source_sizes[source] += size
    assert source_sizes == pytest.approx(
        {"hot": 240_000, "long": 120_000, None: 120_000}, rel=0.04
    )
    histogram = Counter(copy_counts[doc_id] for doc_id in range(16_000))
    for count in range(8):
        expected = 16_000 * math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)
    copy_keys = [
        (doc_id, copy_index)
        for source, doc_id, copy_index, _ in mixed_rows
        if source == "hot"
    ]
    assert_rows_equal(
        copy_keys,
        [
            (doc_id, copy_index)
            for doc_id, count in copy_counts.items()
            for copy_index in range(count)
        ],
    )


def test_shuffle_is_random_balanced_and_independent_of_query_plan(
    docs, monkeypatch, as_if_large
):
    mixed_df = mix_sources(docs)
    rows = collect_rows(mixed_df.select("shuffle_key", "doc_id", "source"))
    partition_sizes = get_partition_sizes(mixed_df)
    assert rows == sorted(rows) and len({source for *_, source in rows[:100]}) == 4
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 1.1 * min(partition_sizes)
        and not re.search("Python|Arrow", get_physical_plan(mixed_df))
    )
    monkeypatch.setattr("reelmart.llm.execution.BROADCAST_BYTES", -1)
    assert (
        collect_rows(
            mix_sources(docs.repartition(5)).select("shuffle_key", "doc_id", "source")
        )
        == rows
    )
    assert (
        collect_rows(
            mix_sources(docs, seed=1).select("shuffle_key", "doc_id", "source")
        )
        != rows
    )


def test_large_mixture_uses_more_partitions_than_session_default(docs, monkeypatch):
    baseline_rows = collect_rows(mix_sources(docs, epochs=2))
    monkeypatch.setattr("reelmart.llm.mixing._CHARACTERS_PER_TASK", 33_000)
    mixed_df = mix_sources(docs, epochs=2)
    assert (
        len(get_partition_sizes(mixed_df)) == 20
        and collect_rows(mixed_df) == baseline_rows
    )


def test_sampling_is_numerically_stable_at_high_rates(spark):
    copy_indices = sorted(
        row.copy
        for row in mix_sources(documents(spark, [(1, "only")]), epochs=40_000).collect()
    )
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(40_000, abs=800)


def test_edge_case_rows_are_copied_unchanged(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            with_edge_case_rows([generate_prose(1, 9), generate_prose(2, 20_000)]),
        )
    )
    mixed_df = mix_sources(docs, epochs=20)
    assert mixed_df.columns == docs.columns
    assert set(collect_rows(mixed_df.drop("copy", "shuffle_key"))) == set(
        collect_rows(docs.drop("copy", "shuffle_key"))
    )
    assert_rows_equal(
        mixed_df.filter("doc_id = 0")
        .groupBy("copy")
        .count()
        .select("count")
        .distinct(),
        [(2,)],
    )


def test_handles_empty_mixtures_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
    assert mix_sources(documents(spark, [(1, "text")]), weights={"other": 1}).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents(spark, []), weights={"any": -1})


def test_query_samples_about_one_epoch_across_all_sources(spark):
    source_counts = Counter(
        collect_rows(
            queries.source_mixture(spark, get_sample_dir("sf0.01")).select("source")
        )
    )
    assert len(source_counts) == 20 and source_counts.total() == pytest.approx(
        1_000, rel=0.15
    )
