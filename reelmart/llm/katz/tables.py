"""Sharding scheme and shard storage format for the n-gram table of one order.

N-grams are sharded by context (all words but the last), so each context's probabilities can be normalised locally. A
context that is too common for that is *hot*: it gets dedicated shards, across which its n-grams are distributed by
last word. Each hot context or *frequent* n-gram accounts for at least a quarter of a shard, so there are at most four
per shard's worth of tokens, and their metadata is sent to every task.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from reelmart.llm.katz import parcels
from reelmart.llm.katz.vocabulary import UNKNOWN_ID

# Base-10 logs are stored as fixed-point multiples of this unit, so sums do not depend on the order of addition.
LOG_UNIT = 2.0**-30
# Number of storage partitions per table. They are processed sequentially to bound shuffle disk usage.
PARTITIONS = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_log_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / LOG_UNIT).astype(np.int64)


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    return values << 1 ^ values >> 63


def zigzag_decode(values: np.ndarray) -> np.ndarray:
    return values >> 1 ^ -(values & 1)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram. Hashes are only compared within a shard or against the few hot keys."""
    hashes = np.full(ngrams.shape[1], _HASH_MULTIPLIER)
    for word_ids in ngrams:
        hashes ^= word_ids.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize n-grams, returning each n-gram's zero-based code and the index of one occurrence of each code."""
    codes, unique_hashes = pd.factorize(hash_ngrams(ngrams))
    indices = np.empty(len(unique_hashes), np.int64)
    indices[codes] = np.arange(len(codes))
    return codes, indices


@dataclass(frozen=True)
class Sharding:
    """Shard layout. Regular shards come first, and `hot_keys[i]` owns `range(first_shards[i], first_shards[i + 1])`."""

    hot_keys: list[int]
    first_shards: list[int]

    @classmethod
    def of(
        cls, hot_counts: Mapping[int, int], tokens: int, shard_tokens: int
    ) -> "Sharding":
        keys = sorted(hot_counts)
        token_counts = [
            max(tokens - sum(hot_counts.values()), 1),
            *[hot_counts[key] for key in keys],
        ]
        return cls(
            keys,
            list(accumulate(math.ceil(count / shard_tokens) for count in token_counts)),
        )

    @cached_property
    def _arrays(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.hot_keys, np.int64), np.array(self.first_shards)

    @property
    def partitions(self) -> range:
        return range(min(PARTITIONS, self.first_shards[-1]))

    def hot_context(self, shard: int) -> int:
        """Return the index of the hot context that owns the shard, or -1 for a regular shard."""
        return int(np.searchsorted(self._arrays[1], shard, side="right")) - 1

    def shards(self, ngrams: np.ndarray) -> np.ndarray:
        hot_keys, first_shards = self._arrays
        context_keys = hash_ngrams(ngrams[:-1])
        shard_ids = context_keys % first_shards[0]
        hot_contexts = hot_keys.get_indexer(context_keys)
        hot = np.flatnonzero(hot_contexts >= 0)
        shard_ids[hot] = (
            first_shards[hot_contexts[hot]]
            + ngrams[-1, hot] % np.diff(first_shards)[hot_contexts[hot]]
        )
        return shard_ids


@dataclass(frozen=True)
class OrderMetadata:
    """Per-order metadata sent to all tasks: sharding, hot-context log backoffs, frequent n-gram log probabilities."""

    sharding: Sharding
    hot_backoffs: list[int]
    frequent_keys: list[int]
    frequent_probabilities: list[int]

    def shards_to_ask(self, ngrams: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return each n-gram's lookup shard. N-grams that cause skew are salted, since any shard can resolve them."""
        shard_ids = self.sharding.shards(ngrams)
        num_regular_shards = self.sharding.first_shards[0]
        use_salt = (ngrams[:-1] == UNKNOWN_ID).any(axis=0)
        hot = np.flatnonzero(shard_ids >= num_regular_shards)
        is_frequent = (
            pd.Index(self.frequent_keys, np.int64).get_indexer(
                hash_ngrams(ngrams.take(hot, 1))
            )
            >= 0
        )
        use_salt[hot] = is_frequent | (ngrams[-1, hot] == UNKNOWN_ID)
        shard_ids[use_salt] = salts[use_salt] % num_regular_shards
        return shard_ids


def pack_shard(
    ngrams: np.ndarray,
    context_codes: np.ndarray,
    probabilities: np.ndarray,
    backoffs: np.ndarray,
) -> pa.Array:
    """Pack a shard: its contexts with their sizes and backoff weights, then its n-grams sorted by context."""
    sort_indices = np.argsort(context_codes)
    contexts = ngrams[
        :-1, sort_indices[parcels.run_starts(context_codes[sort_indices])]
    ]
    context_columns = [
        *contexts,
        np.bincount(context_codes),
        zigzag_encode(to_log_units(backoffs)),
    ]
    return parcels.pack(
        [
            *context_columns,
            ngrams[-1, sort_indices],
            -to_log_units(probabilities[sort_indices]),
        ]
    )


class Shard:
    """In-memory lookup index for one shard of an n-gram table. `packed` is None for an empty shard."""

    def __init__(self, metadata: OrderMetadata, packed: pa.Array | None = None):
        context_keys = [metadata.sharding.hot_keys]
        backoffs = [metadata.hot_backoffs]
        ngram_keys = [metadata.frequent_keys]
        log_probs = [metadata.frequent_probabilities]
        if packed is not None:
            (
                *context_words,
                context_sizes,
                encoded_backoffs,
                last_words,
                neg_log_probs,
            ) = parcels.unpack(packed)
            context_keys.append(hash_ngrams(np.array(context_words)))
            backoffs.append(zigzag_decode(encoded_backoffs))
            ngram_keys.append(
                hash_ngrams(
                    np.vstack(
                        [np.repeat(context_words, context_sizes, axis=1), last_words]
                    )
                )
            )
            log_probs.append(-neg_log_probs)
        self._backoffs = _build_lookup(context_keys, backoffs)
        self._probabilities = _build_lookup(ngram_keys, log_probs)

    def step(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run one step of the recursion, returning a log value per n-gram and the indices of those that must back off.

        The value is the discounted log probability for a seen n-gram, and its context's log backoff weight otherwise.
        """
        log_probs, unseen = _lookup_keys(self._probabilities, hash_ngrams(ngrams))
        log_probs[unseen], _ = _lookup_keys(
            self._backoffs, hash_ngrams(ngrams[:-1].take(unseen, 1))
        )
        return log_probs, unseen


def _build_lookup(keys: list, values: list) -> pd.Series:
    index, data = (
        np.concatenate([np.asarray(part, np.int64) for part in parts])
        for parts in (keys, values)
    )
    lookup = pd.Series(data, index)
    return lookup if lookup.index.is_unique else lookup[~lookup.index.duplicated()]


def _lookup_keys(lookup: pd.Series, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's value (0 if missing) and the indices of the missing keys."""
    indices = lookup.index.get_indexer(keys)
    return np.append(lookup.to_numpy(), 0)[indices], np.flatnonzero(indices < 0)
