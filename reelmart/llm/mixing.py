"""Mixing sources to target weights by Poisson replication, with built-in functions only.

A source's repetition rate is its target size over its actual size. Each document draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a hash of the document. The draw depends on
nothing but the document and the seed, so a retried task, or another partitioning, gives the same mixture.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.execution import join_to_corpus
from reelmart.llm.text import bind, text_or_empty
from reelmart.operators.numbering import explode_ranges
from reelmart.session import task_count
from reelmart.storage.scratch import materialize

# Counts further from the mean than this many standard deviations, plus as many counts, are rarer than one hash value.
_POISSON_TAIL_WIDTH = 10
# The most copies of one document that one task makes.
_COPIES_PER_TASK = 1_000
# About the most characters of the mixture that one task sorts, however few shuffle partitions the session has.
_CHARACTERS_PER_TASK = 128 * 2**20


def _doc_size() -> Column:
    """What a document adds to its source: its characters and one for its end, so that no source has size 0."""
    return F.length(text_or_empty()).cast("long") + 1


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Each `source` with its `size` in characters, its target `share` and the `rate` of repetition that reaches it.

    `weights` need not add up to 1. A source that they omit gets nothing, and the weight of a source that does not
    occur goes to the others. Without them, a source weighs its size to the power of 1 / `temperature`, which lifts
    small sources and holds back large ones. The mixture is expected to be `epochs` times as large as the corpus.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(not weight >= 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and neither weights nor epochs may be negative."
        )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        named = [
            F.when(F.col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        ]
        weight = F.coalesce(*named, F.lit(0.0))
    sized = docs.groupBy("source").agg(F.sum(_doc_size()).alias("size"))
    sources = materialize(sized.withColumn("weight", weight), "source_sizes")
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def _build_poisson_tables(rates: DataFrame) -> DataFrame:
    """Each `source` with a positive rate, the `least` count that it can draw and the `cdf` of the counts from there.

    `mixed_size` is the number of characters that it is expected to give.
    Masses are built up as logarithms, since exp(-rate) underflows for a source that is repeated very often.
    """
    rate, count = F.col("rate"), F.col("count")
    reach = _POISSON_TAIL_WIDTH * (F.sqrt(rate) + 1)
    counts = F.sequence(
        F.greatest(F.floor(rate - reach), F.lit(0)), F.ceil(rate + reach)
    )
    source = Window.partitionBy("source")
    so_far = source.orderBy("count").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rates.filter(rate > 0)
        .withColumn("count", F.explode(counts))
        .withColumn(
            "log_mass", F.sum(F.log(rate / F.greatest(count, F.lit(1)))).over(so_far)
        )
        .withColumn("mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source)))
        .withColumn("cdf", F.sum("mass").over(so_far) / F.sum("mass").over(source))
        .groupBy("source", (rate * F.col("size")).alias("mixed_size"))
        .agg(
            F.min(count).alias("least"),
            F.sort_array(F.collect_list("cdf")).alias("cdf"),
        )
    )


def _hash_to_uniform(*values: Column | str) -> Column:
    """A hash of some values as a number from 0 up to, but without, 1."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def _replicate_rows(drawn: DataFrame, most_copies: int) -> DataFrame:
    """Each row once per `copy` from 0 to its `last`. Those of a tiny source with a large weight take many tasks."""
    few = F.col("last") < _COPIES_PER_TASK
    repeated = drawn.withColumn(
        "copy",
        F.explode(F.when(few & (F.col("last") >= 0), F.sequence("first", "last"))),
    )
    if most_copies <= _COPIES_PER_TASK:
        return repeated
    return repeated.unionByName(
        explode_ranges(drawn.filter(~few), "first", "last", "copy", _COPIES_PER_TASK)
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """The documents, each repeated at its source's `repetition_rates`, in one random order over all partitions.

    Each row gains `copy`, counted from 0, and the `shuffle_key` from 0 to 1 that the rows are sorted by; these replace
    columns of the same names. Other columns pass through. A source is never gathered, however large it is.

    A null source is a source of its own, and a null text has the size of an empty one. Draws are seeded by id and
    whole text, null or not, so rows that repeat both draw alike and tie in the order. An empty table stays empty.
    """
    tables = materialize(
        _build_poisson_tables(
            compute_sampling_rates(docs, weights, temperature, epochs)
        ),
        "poisson_tables",
    )
    table_bytes = 8 * F.size("cdf") + F.zeroifnull(
        F.octet_length(F.col("source").cast("string"))
    )
    extent = [
        F.count("*"),
        F.ceil(F.avg(table_bytes)),
        F.max(F.col("least") + F.size("cdf")),
        F.sum("mixed_size"),
    ]
    sources, row_bytes, most_copies, characters = tables.agg(
        *map(F.zeroifnull, extent)
    ).first()

    rows = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
    )
    matched = join_to_corpus(
        rows,
        tables,
        F.col("row.source").eqNullSafe(F.col("source")),
        "inner",
        sources,
        row_bytes,
    )
    copies = F.col("least") + bind(
        _hash_to_uniform("lot"),
        lambda point: F.size(F.filter("cdf", lambda step: step <= point)),
    )
    drawn = matched.select(
        "row", "lot", F.lit(0).cast("long").alias("first"), (copies - 1).alias("last")
    )
    keyed = (
        F.col("row")
        .withField("copy", F.col("copy"))
        .withField("shuffle_key", _hash_to_uniform("lot", "copy"))
    )

    # The key is uniform, so its ranges are known without a pass that samples it.
    tasks = max(
        task_count(docs.sparkSession), math.ceil(characters / _CHARACTERS_PER_TASK)
    )
    mixed = (
        _replicate_rows(drawn, most_copies).select(keyed.alias("row")).select("row.*")
    )
    return mixed.repartitionById(
        tasks, (F.col("shuffle_key") * tasks).cast("int")
    ).sortWithinPartitions("shuffle_key")
