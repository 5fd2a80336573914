"""Evaluate the backoff recursion for every token of a corpus, one order at a time.

Each token's n-gram is shuffled to its highest-order shard, which holds its probability if it was seen in training.
Otherwise its context's backoff weight is applied, its first word is dropped and it is looked up at the next lower
order, down to the unigrams. Shards return only a partial sum per document.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.katz import parcels
from reelmart.llm.katz.estimation import Unigrams, table_folder
from reelmart.llm.katz.tables import (
    LOG_UNIT,
    PARTITIONS,
    OrderMetadata,
    Shard,
    to_log_units,
    zigzag_decode,
    zigzag_encode,
)
from reelmart.llm.katz.vocabulary import DOC_INDEX_BITS, Block, WordCounts, iter_blocks
from reelmart.operators.joins import union_all
from reelmart.storage.scratch import scratch_folder

# Additive smoothing for the baseline unigram score. Applies to every count, including the unknown word's.
PSEUDO_COUNT = 0.5

# Converts record batches to token matrices: a row of document numbers, then one row per word of the n-gram.
_TokenReader = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]

_LOOKUP_RESULT_SCHEMA = f"{parcels.SCHEMA}, settled boolean"
_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, unigram_score double, score double"


def _pack_lookup_results(
    keys: np.ndarray, table: np.ndarray, settled: bool
) -> pa.RecordBatch:
    packed = parcels.pack_by_key(keys, table)
    return packed.append_column("settled", pa.array(np.full(len(packed), settled)))


def _pack_document_sums(
    doc_numbers: np.ndarray, log_probs: np.ndarray
) -> pa.RecordBatch:
    starts = parcels.run_starts(doc_numbers)
    sums = np.array(
        [
            doc_numbers[starts] % 2**DOC_INDEX_BITS,
            zigzag_encode(np.add.reduceat(log_probs, starts)),
        ]
    )
    return _pack_lookup_results(
        doc_numbers[starts] >> DOC_INDEX_BITS, sums, settled=True
    )


def _iter_pending_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (tokens for batch in batches for tokens in parcels.iter_chunks(batch))


def _lookup_partition(
    ngrams_df: DataFrame,
    metadata: OrderMetadata,
    partition: int,
    source_df: DataFrame,
    read_tokens: _TokenReader,
) -> DataFrame:
    """Look up the tokens whose shard is in `partition`. Return `settled` partial sums and the tokens that back off."""

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in read_tokens(batches):
            shard_ids = metadata.shards_to_ask(tokens[1:], salts=tokens[0])
            in_partition = np.flatnonzero(shard_ids % PARTITIONS == partition)
            yield parcels.pack_by_key(
                shard_ids[in_partition], tokens.take(in_partition, axis=1)
            )

    def lookup_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Load each shard from its stored row, which sorts first, then stream any number of token lookups over it."""
        key, shard = None, None
        for batch in batches:
            starts = parcels.run_starts(batch["key"].to_numpy())
            for group in (
                batch[start:end]
                for start, end in zip(starts, [*starts[1:], len(batch)])
            ):
                if group["stored"][0].as_py():
                    key = group["key"][0].as_py()
                    shard = Shard(metadata, group["columns"][:1])
                    group = group[1:]
                elif group["key"][0].as_py() != key:
                    key = group["key"][0].as_py()
                    shard = Shard(metadata)
                for tokens in parcels.iter_chunks(group):
                    log_probs, unseen = shard.step(tokens[1:])
                    yield _pack_document_sums(tokens[0], log_probs)
                    yield _pack_lookup_results(
                        np.zeros_like(unseen),
                        np.delete(tokens[:, unseen], 1, axis=0),
                        settled=False,
                    )

    shards_df = ngrams_df.filter(F.col("partition") == partition).select(
        "key", "columns", F.lit(True).alias("stored")
    )
    requests_df = source_df.mapInArrow(route_to_shards, parcels.SCHEMA).withColumn(
        "stored", F.lit(False)
    )
    colocated_df = (
        shards_df.union(requests_df)
        .repartition("key")
        .sortWithinPartitions("key", F.desc("stored"))
    )
    return colocated_df.mapInArrow(lookup_tokens, _LOOKUP_RESULT_SCHEMA)


def _compute_log_probabilities(
    folder: str,
    order_metadata: Sequence[OrderMetadata],
    unigrams: Unigrams,
    source_df: DataFrame,
    read_tokens: _TokenReader,
) -> DataFrame:
    """Return the partial sums of each document's log probability as packed rows keyed by block."""
    spark = source_df.sparkSession
    if not order_metadata:

        def score_unigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_numbers, word_ids in read_tokens(batches):
                yield _pack_document_sums(
                    doc_numbers, to_log_units(unigrams.probabilities(word_ids))
                )

        return source_df.mapInArrow(score_unigrams, _LOOKUP_RESULT_SCHEMA)

    *lower_metadata, metadata = order_metadata
    ngrams_df = spark.read.schema(f"{parcels.SCHEMA}, partition int").parquet(
        table_folder(folder, len(order_metadata) + 1)
    )
    partitions = metadata.sharding.partitions
    lookup_dfs = (
        _lookup_partition(ngrams_df, metadata, partition, source_df, read_tokens)
        for partition in partitions
    )
    results_df = union_all(
        parcels.store(df, scratch_folder(spark, "answers"), "settled")
        for df in lookup_dfs
    )
    backoff_df = _compute_log_probabilities(
        folder,
        lower_metadata,
        unigrams,
        results_df.filter(~F.col("settled")),
        _iter_pending_tokens,
    )
    return results_df.filter("settled").unionByName(backoff_df)


def score_blocks(
    corpus: DataFrame,
    folder: str,
    word_counts: WordCounts,
    order_metadata: Sequence[OrderMetadata],
) -> DataFrame:
    """Score an encoded corpus, returning one row per document."""
    order = len(order_metadata) + 1
    smoothed_total = word_counts.tokens + PSEUDO_COUNT * (sum(word_counts.words) + 1)

    def iter_corpus_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.vstack([block.document_numbers(), block.ngrams(order)])
            for block in iter_blocks(batches)
        )

    def aggregate_scores(block_row: pa.Table, partial_sums: pa.Table) -> pa.Table:
        block = Block(block_row)
        doc_indices, log_probs = parcels.unpack(partial_sums["columns"])
        totals = np.zeros_like(block.lengths)
        counts = word_counts[block.tokens]
        np.add.at(totals, doc_indices, zigzag_decode(log_probs))
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "learned": block.learn,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts > 0, block.starts, dtype=np.int64),
                "unigram_score": np.add.reduceat(
                    np.log10((counts + PSEUDO_COUNT) / smoothed_total), block.starts
                ),
                "score": totals * LOG_UNIT,
            }
        )

    partial_sums_df = _compute_log_probabilities(
        folder, order_metadata, Unigrams(word_counts), corpus, iter_corpus_tokens
    )
    return (
        corpus.groupBy("block")
        .cogroup(partial_sums_df.groupBy("key"))
        .applyInArrow(aggregate_scores, _SCORES_SCHEMA)
    )
