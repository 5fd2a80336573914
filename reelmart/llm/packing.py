"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces longer than a third of a sequence are paired greedily, at most two per sequence. The rest are packed with
best-fit decreasing. Pieces of equal length are interchangeable, so the plan is built from a length histogram and
its size depends only on the capacity. Each piece is assigned a slot in the plan by its rank.
The result is equivalent to packing the whole corpus at once, regardless of partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.numbering import number_rows
from reelmart.storage.scratch import materialize

SEQUENCE_LENGTH = 2048

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


@dataclass(frozen=True)
class Layout:
    """A packing pattern used `sequences` times, with (length, count) pairs in `content` and `gap` unused tokens."""

    sequences: int
    gap: int
    content: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, per_sequence: int, n_sequences: int) -> "Layout":
        return Layout(
            n_sequences,
            self.gap - length * per_sequence,
            (*self.content, (length, per_sequence)),
        )


def _pair_large_pieces(counts: Mapping[int, int], capacity: int) -> Iterator[Layout]:
    """Repeatedly pair the longest remaining piece with the longest other piece that fits in the same sequence."""
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        longest = lengths[-1]
        n_candidates = len(lengths) - (remaining[longest] == 1)
        n_fitting = bisect_right(lengths, capacity - longest, hi=n_candidates)
        content = Counter([longest, lengths[n_fitting - 1]] if n_fitting else [longest])
        n_sequences = min(
            remaining[length] // per_sequence
            for length, per_sequence in content.items()
        )
        yield Layout(
            n_sequences, capacity - sum(content.elements()), tuple(content.items())
        )
        for length, per_sequence in content.items():
            remaining[length] -= n_sequences * per_sequence
            if not remaining[length]:
                lengths.remove(length)


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack `counts[length]` pieces of each length, grouping identically packed sequences into one layout."""
    large_counts = {
        length: count for length, count in counts.items() if 3 * length > capacity
    }
    by_gap = attrgetter("gap")
    layouts = sorted(
        [
            *_pair_large_pieces(large_counts, capacity),
            Layout(sum(counts.values()), capacity),
        ],
        key=by_gap,
    )
    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        remaining = counts[length]
        while remaining:
            # The best fit for one piece stays the best fit for the next of the same length, as long as it has room.
            best_fit = layouts.pop(bisect_left(layouts, length, key=by_gap))
            per_sequence = min(best_fit.gap // length, remaining)
            n_filled = min(best_fit.sequences, remaining // per_sequence)
            insort(layouts, best_fit.adding(length, per_sequence, n_filled), key=by_gap)
            if n_filled < best_fit.sequences:
                insort(
                    layouts,
                    replace(best_fit, sequences=best_fit.sequences - n_filled),
                    key=by_gap,
                )
            remaining -= n_filled * per_sequence
    return [layout for layout in layouts if layout.content]


def _build_slot_table(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table from rank ranges to sequence slots, with pieces ranked from 1 by ascending length."""
    lengths = sorted(counts)
    next_rank = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=1))
    )
    slots, first_sequence = [], 0
    for layout in plan_layouts(counts, capacity):
        offset = 0
        for length, per_sequence in layout.content:
            n_pieces = layout.sequences * per_sequence
            slots.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            length,
                            next_rank[length],
                            n_pieces,
                            per_sequence,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length] += n_pieces
            offset += length * per_sequence
        first_sequence += layout.sequences
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and a start `offset` in that sequence, based on its `length`.

    Sequences are contiguous and hold at most `capacity` tokens. The two columns replace any of the same names; all
    others pass through, including nulls. Ties on length are broken by a row hash, and duplicate rows each get their
    own slot. Empty input produces empty output. Raises ValueError if a length is null or outside [1, `capacity`].
    """
    spark = pieces.sparkSession
    rows = materialize(
        pieces.select(F.col("length").cast("long"), F.struct("*").alias("row")),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")

    ranked = number_rows(rows, ["length", F.xxhash64("row")], "rank")
    relative_rank = F.col("rank") - F.col("first_rank")
    slots = F.broadcast(spark.createDataFrame(_build_slot_table(counts, capacity)))
    assigned = ranked.join(slots, "length").filter(
        relative_rank.between(0, F.col("pieces") - 1)
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, F.col("per_sequence")
    )
    offset = F.col("first_offset") + relative_rank % F.col("per_sequence") * F.col(
        "length"
    )
    output_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids`, plus `doc_ids` and `offsets` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped.select("sequence_id", ids, "parts.doc_id", "parts.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )
