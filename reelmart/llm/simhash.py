"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

If the 64 bits are split into k + 3 blocks, two fingerprints that differ in at most k bits match in at least three
blocks. Fingerprints are therefore joined on every combination of three blocks, and the candidate pairs are filtered by
Hamming distance. Oversized buckets are split recursively in the same way, using the bits not yet in the bucket key,
so no pair is missed. Exact duplicates share a fingerprint and are deduplicated before the join.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelmart.llm.execution import join_to_corpus, ship_package_to_workers
from reelmart.llm.text import text_or_empty
from reelmart.operators.graph import connected_components
from reelmart.operators.joins import skew_join, union_all
from reelmart.storage.parquet import observe_count
from reelmart.storage.scratch import materialize, write_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Maximum number of distinct fingerprints per bucket for pairwise comparison.
MAX_BUCKET = 64

_KEY_BLOCKS = 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: each bit is set if it is set in over half of the word shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _fingerprint_column(docs: DataFrame, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    ship_package_to_workers(docs.sparkSession)
    return fingerprint_udf(text_or_empty().cast("binary"))


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Extend `mask` with blocks of unmasked bits. Near-duplicates that match on it match on at least one result."""
    bit_values = [*[1 << bit for bit in range(63)], -(1 << 63)]
    free = [value for value in bit_values if not mask & value]
    num_blocks = min(max_distance + _KEY_BLOCKS, len(free))
    blocks = [
        sum(free[i * len(free) // num_blocks : (i + 1) * len(free) // num_blocks])
        for i in range(num_blocks)
    ]
    return [
        mask + sum(key_blocks)
        for key_blocks in combinations(blocks, num_blocks - max_distance)
    ]


def _assign_buckets(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Refine the members' `masks` and return a row per `fingerprint` and new `mask`, with the masked bits as `key`."""
    if masks == [0]:
        refined = members.select(
            "fingerprint",
            F.explode(F.lit(_refine_masks(0, max_distance))).alias("finer"),
        )
    else:
        mask_rows = [
            {"mask": mask, "finer": finer}
            for mask in masks
            for finer in _refine_masks(mask, max_distance)
        ]
        finer_masks = F.broadcast(
            members.sparkSession.createDataFrame(pa.Table.from_pylist(mask_rows))
        )
        refined = (
            members.join(finer_masks, "mask").select("fingerprint", "finer").distinct()
        )
    key = F.col("fingerprint").bitwiseAND(F.col("finer"))
    return refined.select("fingerprint", F.col("finer").alias("mask"), key.alias("key"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return all (`low`, `high`) pairs of distinct `fingerprint` values within Hamming distance `max_distance`."""
    keys = ["mask", "key"]
    # A bucket above this size has more than `max_distance` unmasked bits, so it can always be split again.
    is_oversized = F.col("count") > max(max_bucket, 2**max_distance)
    members, masks, small_buckets = (
        fingerprints.select("fingerprint", F.lit(0).alias("mask")).distinct(),
        [0],
        [],
    )
    while masks:
        bucketed = _assign_buckets(members, masks, max_distance)
        bucket_sizes = bucketed.groupBy(keys).count().filter(F.col("count") > 1)
        with_sizes = materialize(
            skew_join(bucketed, bucket_sizes, keys), "simhash_buckets"
        )
        small_buckets.append(
            with_sizes.filter(~is_oversized).select(*keys, "fingerprint")
        )
        members = with_sizes.filter(is_oversized)
        masks = [row.mask for row in members.select("mask").distinct().collect()]

    buckets = union_all(small_buckets)
    pairs = (
        buckets.toDF(*keys, "low")
        .join(buckets.toDF(*keys, "high"), keys)
        .filter(F.col("low") < F.col("high"))
    )
    distance = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    return pairs.filter(distance <= max_distance).select("low", "high").distinct()


def _assign_groups(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Add a `group` column identifying each row's connected component in the near-duplicate graph."""
    fingerprints = materialize(fingerprints, "fingerprints")
    edges = find_near_duplicate_pairs(fingerprints, max_distance, max_bucket)
    memberships = edges.select(
        F.col("low").alias("group"), F.explode(F.array("low", "high")).alias("member")
    )
    components = connected_components(memberships.distinct()).toDF(
        "fingerprint", "group"
    )
    grouped = skew_join(fingerprints, components, "fingerprint", "left")
    return materialize(
        grouped.withColumn("group", F.coalesce("group", "fingerprint")),
        "simhash_groups",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle; a null or blank text has
    fingerprint 0 and is matched like any other. Tied bits are set to 0. Long texts are not truncated. Duplicate rows
    are preserved, and `component_id` is null only if every id in the component is null. Other columns are not read,
    and empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", _fingerprint_column(docs, shingle_words).alias("fingerprint")
    )
    grouped = _assign_groups(fingerprints, max_distance, max_bucket)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return skew_join(grouped, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Keep exactly one row, with all columns, per `find_near_duplicate_groups` group: the one with the smallest id.

    Null ids sort last. Ties on id are broken by a hash of the text, and then by the remaining columns.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_key"),
    )
    fingerprints = docs.select(
        row_key.alias("identity"),
        _fingerprint_column(docs, shingle_words).alias("fingerprint"),
    )
    grouped = _assign_groups(fingerprints, max_distance, max_bucket)
    group_stats = grouped.groupBy("group").agg(
        F.min("identity").alias("first"), F.count("*").alias("size")
    )
    duplicates = skew_join(grouped, group_stats.filter(F.col("size") > 1), "group")
    key_counts = duplicates.groupBy(
        "identity", (F.col("identity") == F.col("first")).alias("stays")
    ).count()
    dedup_keys, get_tie_count = observe_count(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)), F.col("stays")
    )
    snapshot = write_scratch(dedup_keys, "near_duplicates")

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        rows = docs.select(row_key.alias("identity"), F.struct("*").alias("row"))
        return join_to_corpus(
            rows, keys.select("identity"), "identity", how, snapshot.row_count, 48
        )

    dedup_keys = snapshot.read(docs.sparkSession)
    result = filter_by_keys(dedup_keys, "left_anti")
    if get_tie_count():
        row = F.min_by("row", F.to_json("row")).alias("row")
        result = result.unionByName(
            filter_by_keys(dedup_keys.filter("stays"), "left_semi")
            .groupBy("identity")
            .agg(row)
        )
    return result.select("row.*")
