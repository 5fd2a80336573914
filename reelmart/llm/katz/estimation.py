"""Estimate the model's n-gram tables, from the lowest order to the highest.

For a context h and the shorter context h' without its first word,

    P(w | h) = d(c(h w)) * c(h w) / c(h)    if h w was seen, with the Good-Turing discount d,
    P(w | h) = a(h) * P(w | h')             otherwise.

The backoff weight a(h) is the probability mass freed by discounting, divided by the mass that h' assigns to the words
unseen after h, so each context's probabilities sum to exactly 1. The highest-order n-gram counts are shuffled to the
shards of each order in turn and carry their lower-order count and total, so no order needs a join or lookup.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.katz import parcels
from reelmart.llm.katz.tables import (
    PARTITIONS,
    OrderMetadata,
    Sharding,
    distinct,
    hash_ngrams,
    pack_shard,
    to_log_units,
)
from reelmart.llm.katz.vocabulary import WordCounts, iter_blocks
from reelmart.operators.joins import union_all
from reelmart.storage.files import OwnedFolder
from reelmart.storage.scratch import application_folder

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_LOW_COUNTS = np.arange(MAX_DISCOUNTED_COUNT + 2)
_SHARD_STATS_SCHEMA = (
    f"{parcels.SCHEMA}, hot_context int, total long, lower_mass double, counts_of_counts array<long>, "
    "frequent array<struct<key: long, count: long>>"
)


@dataclass(frozen=True)
class Discounts:
    """Count discounts. `taken[c]` is the amount subtracted from count c, for c from 0 to the first reliable count."""

    taken: np.ndarray

    @classmethod
    def good_turing(cls, counts_of_counts: Sequence[int]) -> "Discounts":
        """Compute Katz's Good-Turing discounts, skipping counts whose discount ratio is not between 0 and 1."""
        n_r = counts_of_counts
        amounts = np.zeros(len(_LOW_COUNTS))
        correction = (
            (MAX_DISCOUNTED_COUNT + 1) * n_r[MAX_DISCOUNTED_COUNT + 1] / n_r[1]
            if n_r[1]
            else 1
        )
        for count in range(1, MAX_DISCOUNTED_COUNT + 1):
            if n_r[count] and correction < 1:
                ratio = (
                    (count + 1) * n_r[count + 1] / (count * n_r[count]) - correction
                ) / (1 - correction)
                amounts[count] = (1 - ratio) * count if 0 < ratio < 1 else 0
        return cls(amounts)

    def freed(self, counts: np.ndarray) -> np.ndarray:
        return self.taken.take(counts, mode="clip")

    def probabilities(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return (counts - self.freed(counts)) / totals


def _normalise(
    totals: np.ndarray, freed: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and backoff weight, reserving one extra count if discounting frees no mass."""
    reserve = freed == 0
    return totals + reserve, (freed + reserve) / (totals + reserve) / np.maximum(
        1 - lower_mass, np.finfo(float).eps
    )


class Unigrams:
    """The unigram distribution. The mass freed by discounting is the probability of an unknown word."""

    def __init__(self, word_counts: WordCounts):
        self._word_counts = word_counts
        num_words_by_count = dict(zip(word_counts.counts, word_counts.words))
        counts_of_counts = [num_words_by_count.get(count, 0) for count in _LOW_COUNTS]
        self._discounts = Discounts.good_turing(counts_of_counts)
        self._total, self._unknown = _normalise(
            word_counts.tokens, self._discounts.taken @ counts_of_counts, 0
        )

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        counts = self._word_counts[ids]
        return np.where(
            counts > 0,
            self._discounts.probabilities(counts, self._total),
            self._unknown,
        )


@dataclass(frozen=True)
class _NgramCounts:
    """The distinct n-grams of one order in one shard. `of_entry` maps each longer entry to its n-gram's index."""

    of_entry: np.ndarray | None
    ngrams: np.ndarray
    counts: np.ndarray
    lower_probabilities: np.ndarray


@dataclass(frozen=True)
class _OrderCounts:
    """Shards and counts the n-grams of one order, before its discounts are known.

    An *entry* is a highest-order n-gram and its count. Above order 2, its lower-order count and denominator follow.
    """

    length: int
    longest: int
    sharding: Sharding
    below: Unigrams | Discounts
    frequent_above: int

    def last_words(self, entries: np.ndarray) -> np.ndarray:
        return entries[self.longest - self.length : self.longest]

    def send(self, entries: np.ndarray) -> pa.RecordBatch:
        return parcels.pack_by_key(
            self.sharding.shards(self.last_words(entries)), entries
        )

    def tally(self, entries: np.ndarray) -> _NgramCounts:
        ngrams = self.last_words(entries)
        counts = entries[self.longest]
        lower_inputs = ngrams[-1:] if self.length == 2 else entries[-2:]
        codes = None
        if self.length < self.longest:
            codes, indices = distinct(ngrams)
            ngrams = ngrams.take(indices, 1)
            lower_inputs = lower_inputs.take(indices, 1)
            counts = _sum_counts_by_index(codes, counts)
        return _NgramCounts(
            codes, ngrams, counts, self.below.probabilities(*lower_inputs)
        )

    def gather(self, shard_rows: pa.Table) -> pa.Table:
        """Merge one shard's entries and compute the partial aggregates needed for discounts and hot contexts."""
        entries = np.array(parcels.unpack(shard_rows["columns"]))
        # Duplicate entries from different blocks only occur in the first shuffle, to order 2.
        entries = _merge_entries(entries, self.longest) if self.length == 2 else entries
        ngram_counts = self.tally(entries)
        shard = shard_rows["key"][0].as_py()
        frequent_indices = np.flatnonzero(ngram_counts.counts > self.frequent_above)
        fields = [
            hash_ngrams(ngram_counts.ngrams[:, frequent_indices]),
            ngram_counts.counts[frequent_indices],
        ]
        frequent_ngrams = pa.StructArray.from_arrays(fields, ["key", "count"])
        return pa.table(
            {
                "key": [shard],
                "columns": parcels.pack(entries),
                "hot_context": pa.array([self.sharding.hot_context(shard)], pa.int32()),
                "total": [ngram_counts.counts.sum()],
                "lower_mass": [ngram_counts.lower_probabilities.sum()],
                "counts_of_counts": [
                    [
                        np.count_nonzero(ngram_counts.counts == count)
                        for count in _LOW_COUNTS
                    ]
                ],
                "frequent": pa.ListArray.from_arrays(
                    [0, len(frequent_ngrams)], frequent_ngrams
                ),
            }
        )


def _sum_counts_by_index(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(indices, counts).astype(np.int64)


def _merge_entries(entries: np.ndarray, max_order: int) -> np.ndarray:
    codes, indices = distinct(entries[:max_order])
    merged = entries.take(indices, axis=1)
    merged[max_order] = _sum_counts_by_index(codes, entries[max_order])
    return merged


class _OrderEstimator:
    """Estimates one order from statistics aggregated over all its shards, collected as one row per hot context."""

    def __init__(self, order: _OrderCounts, stats_df: DataFrame):
        self.order = order
        low_counts_agg = F.array(
            *[
                F.sum(F.col("counts_of_counts")[count])
                for count in range(len(_LOW_COUNTS))
            ]
        )
        frequent_agg = F.flatten(
            F.collect_list(F.when(F.size("frequent") > 0, F.col("frequent")))
        )
        context_stats = (
            stats_df.groupBy("hot_context")
            .agg(F.sum("total"), F.sum("lower_mass"), low_counts_agg, frequent_agg)
            .collect()
        )

        # The last index, -1, holds the combined statistics of all regular shards.
        num_groups = len(order.sharding.hot_keys) + 1
        totals = np.zeros(num_groups, np.int64)
        lower_mass = np.zeros(num_groups)
        counts_of_counts = np.zeros((num_groups, len(_LOW_COUNTS)), np.int64)
        frequent_ngrams = []
        for context, total, mass, low_counts, context_ngrams in context_stats:
            totals[context], lower_mass[context], counts_of_counts[context] = (
                total,
                mass,
                low_counts,
            )
            frequent_ngrams += [(key, count, context) for key, count in context_ngrams]
        self.discounts = Discounts.good_turing(counts_of_counts.sum(axis=0).tolist())
        freed = counts_of_counts @ self.discounts.taken
        self._hot_divisors, self._hot_backoffs = _normalise(
            totals[:-1], freed[:-1], lower_mass[:-1]
        )

        keys, counts, contexts = (
            np.array(sorted(frequent_ngrams), np.int64).reshape(-1, 3).T
        )
        self.frequent_counts = dict(zip(keys.tolist(), counts.tolist()))
        probabilities = self.discounts.probabilities(
            counts, self._hot_divisors[contexts]
        )
        backoffs = to_log_units(self._hot_backoffs).tolist()
        self.directory = OrderMetadata(
            order.sharding,
            backoffs,
            keys.tolist(),
            to_log_units(probabilities).tolist(),
        )

    def _contexts(
        self, shard: int, ngram_counts: _NgramCounts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's context code, and each context's denominator and backoff weight."""
        if (hot_index := self.order.sharding.hot_context(shard)) >= 0:
            return (
                np.zeros_like(ngram_counts.counts),
                self._hot_divisors[[hot_index]],
                self._hot_backoffs[[hot_index]],
            )
        context_codes, _ = distinct(ngram_counts.ngrams[:-1])
        freed = np.bincount(context_codes, self.discounts.freed(ngram_counts.counts))
        lower_mass = np.bincount(context_codes, ngram_counts.lower_probabilities)
        return context_codes, *_normalise(
            _sum_counts_by_index(context_codes, ngram_counts.counts), freed, lower_mass
        )

    def table(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, entries in _iter_shards(batches):
            ngram_counts = self.order.tally(entries)
            context_codes, denominators, backoffs = self._contexts(shard, ngram_counts)
            probabilities = self.discounts.probabilities(
                ngram_counts.counts, denominators[context_codes]
            )
            packed = pack_shard(
                ngram_counts.ngrams, context_codes, probabilities, backoffs
            )
            yield pa.record_batch({"key": [shard], "columns": packed})

    def pass_on(
        self, batches: Iterator[pa.RecordBatch], next_order: _OrderCounts
    ) -> Iterator[pa.RecordBatch]:
        for shard, entries in _iter_shards(batches):
            ngram_counts = self.order.tally(entries)
            context_codes, denominators, _ = self._contexts(shard, ngram_counts)
            lower_inputs = [
                ngram_counts.counts[ngram_counts.of_entry],
                denominators[context_codes][ngram_counts.of_entry],
            ]
            yield next_order.send(
                np.vstack([entries[: next_order.longest + 1], *lower_inputs])
            )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row, shard in enumerate(batch["key"].to_pylist()):
            yield shard, np.array(parcels.unpack(batch["columns"].slice(row, 1)))


def _count_ngrams(corpus: DataFrame, bigrams: _OrderCounts) -> DataFrame:
    """Count the training documents' highest-order n-grams within each block and key the entries by bigram shard."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            entries = np.vstack(
                [block.ngrams(bigrams.longest), np.ones_like(block.tokens)]
            )
            yield bigrams.send(
                _merge_entries(
                    entries.compress(block.is_learned(), axis=1), bigrams.longest
                )
            )

    return corpus.mapInArrow(count_partition, parcels.SCHEMA)


def _store_partitioned(df: DataFrame, folder: str) -> DataFrame:
    return parcels.store(
        df.withColumn("partition", F.col("key") % PARTITIONS), folder, "partition"
    )


def _iter_partitions(
    entries_df: DataFrame, source_folder: OwnedFolder, sharding: Sharding
) -> Iterator[DataFrame]:
    """Yield entries one partition at a time, deleting consumed data so at most two copies of the counts are on disk."""
    staging_folder = OwnedFolder(
        entries_df.sparkSession,
        application_folder(entries_df.sparkSession),
        "ngram_parcels",
    )
    staged_df = _store_partitioned(entries_df, staging_folder.path)
    source_folder.remove()
    for partition in sharding.partitions:
        yield staged_df.filter(F.col("partition") == partition)
        staging_folder.remove(f"partition={partition}")
    staging_folder.remove()


def table_folder(folder: str, order: int) -> str:
    return f"{folder}/ngrams/order={order}"


@dataclass(frozen=True)
class EstimationJob:
    """Writes the n-gram tables for orders 2 through `longest` to a model's `folder`."""

    word_counts: WordCounts
    longest: int
    shard_tokens: int
    folder: str

    def run(self, corpus: DataFrame) -> list[OrderMetadata]:
        """Estimate the tables from an encoded corpus and return the metadata for each order."""
        counts = self.word_counts
        num_hot_words = sum(
            num_words
            for count, num_words in zip(counts.counts, counts.words)
            if count > self._frequent_above
        )
        hot_ids = np.arange(1, num_hot_words + 1)
        bigrams = self._order(
            2,
            dict(zip(hash_ngrams(hot_ids[None]).tolist(), counts[hot_ids].tolist())),
            Unigrams(counts),
        )
        return self._from(
            bigrams, [_count_ngrams(corpus, bigrams)], corpus.sparkSession
        )

    @property
    def _frequent_above(self) -> int:
        return self.shard_tokens // 4

    def _order(
        self,
        length: int,
        lower_frequent_counts: Mapping[int, int],
        lower_model: Unigrams | Discounts,
    ) -> _OrderCounts:
        """Set up counting for one order, using the frequent lower-order n-grams as its hot contexts.

        A context's count equals that of the matching lower-order n-gram, except for the start-of-document context.
        """
        hot_counts = dict(lower_frequent_counts)
        end_id = self.word_counts.end_id
        if (num_docs := int(self.word_counts[end_id])) > self._frequent_above:
            hot_counts[hash_ngrams(np.full((length - 1, 1), end_id)).item()] = num_docs
        sharding = Sharding.of(hot_counts, self.word_counts.tokens, self.shard_tokens)
        return _OrderCounts(
            length, self.longest, sharding, lower_model, self._frequent_above
        )

    def _from(
        self, order: _OrderCounts, entry_dfs: Iterable[DataFrame], spark: SparkSession
    ) -> list[OrderMetadata]:
        """Write the tables for this and all higher orders. Each input DataFrame must hold all rows of its shards."""
        scratch = OwnedFolder(spark, application_folder(spark), "ngram_counts")
        stats_dfs = (
            df.groupBy("key").applyInArrow(
                lambda group: order.gather(group), _SHARD_STATS_SCHEMA
            )
            for df in entry_dfs
        )
        stats_df = union_all(
            parcels.store(df, f"{scratch.path}/{index}")
            for index, df in enumerate(stats_dfs)
        )

        estimator = _OrderEstimator(order, stats_df)
        shards_df = stats_df.select("key", "columns")
        _store_partitioned(
            shards_df.mapInArrow(estimator.table, parcels.SCHEMA),
            table_folder(self.folder, order.length),
        )
        if order.length == self.longest:
            scratch.remove()
            return [estimator.directory]

        next_order = self._order(
            order.length + 1, estimator.frequent_counts, estimator.discounts
        )
        next_entries_df = shards_df.mapInArrow(
            lambda batches: estimator.pass_on(batches, next_order), parcels.SCHEMA
        )
        return [
            estimator.directory,
            *self._from(
                next_order,
                _iter_partitions(next_entries_df, scratch, next_order.sharding),
                spark,
            ),
        ]
