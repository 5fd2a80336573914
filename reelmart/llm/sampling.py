"""Bounded, deterministic sampling of labelled texts for classifier training."""

from collections import Counter, defaultdict
from collections.abc import Hashable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelmart.llm.text import text_or_empty
from reelmart.operators.joins import skew_join
from reelmart.operators.numbering import top_per_group
from reelmart.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the collected training sample, regardless of corpus size. `total_bytes` is split evenly by label."""

    texts_per_label: int = 1_000
    total_texts: int = 50_000
    total_bytes: int = 6 * 2**20


def project_text_metadata(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` along with each text's hash `key` and `size` in bytes."""
    text = text_or_empty()
    return docs.select(
        *columns, F.xxhash64(text).alias("key"), F.octet_length(text).alias("size")
    )


def _take_smallest_by_hash(candidates: DataFrame, bounds: SampleBounds) -> list[Row]:
    """Collect the candidates with the smallest hash keys, round-robin across labels."""
    deduped = materialize(candidates.distinct(), "offers")
    # Keys are uniform, so a frequent label's keys that are too large to make its top k are pruned before ranking.
    cutoff = (2 * bounds.texts_per_label + 50) / F.col("count")
    pruned = skew_join(deduped, deduped.groupBy("label").count(), "label").filter(
        F.col("key") / 2.0**64 + 0.5 < cutoff
    )
    ranked = top_per_group(pruned, ["label"], ["key"], bounds.texts_per_label)
    return ranked.orderBy("place", "label").limit(bounds.total_texts).collect()


def draw_sample(
    candidates: DataFrame, docs: DataFrame, bounds: SampleBounds
) -> dict[Hashable, list[str]]:
    """Sample distinct full texts from `docs` for each non-null label in `candidates` (`label`, `key`, `size`).

    Texts are sampled in hash order, so the result is independent of ids and partitioning. Empty texts, and texts
    that exceed their label's remaining byte budget, are skipped.
    """
    is_eligible = F.col("label").isNotNull() & F.col("size").between(
        1, bounds.total_bytes
    )
    with scratch_scope():
        sampled_rows = _take_smallest_by_hash(
            candidates.filter(is_eligible).select("label", "key", "size"), bounds
        )

    bytes_per_label = bounds.total_bytes // max(
        len({row.label for row in sampled_rows}), 1
    )
    used_bytes = Counter()
    keys_by_label = defaultdict(list)
    for row in sampled_rows:
        if used_bytes[row.label] + row.size <= bytes_per_label:
            used_bytes[row.label] += row.size
            keys_by_label[row.label].append(row.key)

    sampled_keys = pa.table(
        {
            "key": pa.array(
                [key for keys in keys_by_label.values() for key in keys], pa.int64()
            )
        }
    )
    keyed_docs = docs.select(
        F.xxhash64(text_or_empty()).alias("key"), text_or_empty().alias("text")
    )
    texts = dict(
        keyed_docs.join(
            F.broadcast(docs.sparkSession.createDataFrame(sampled_keys)), "key", "semi"
        )
        .distinct()
        .collect()
    )
    return {
        label: [texts[key] for key in keys_by_label[label]]
        for label in sorted(keys_by_label)
    }
