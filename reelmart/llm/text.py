"""Shared column expressions for text processing. All of them run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, consistent with Python's bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running aggregate (e.g. sum, max) of non-negative numbers in log2(n) passes with a doubling stride."""
    passes = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    def apply_pass(acc: Column, pass_index: Column) -> Column:
        stride = F.pow(2, pass_index).cast("int")
        return F.transform(
            acc,
            lambda total, index: combine(
                total, F.zeroifnull(F.get(acc, index - stride))
            ),
        )

    return F.aggregate(passes, values, apply_pass)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span, or each run of overlapping spans, with `replacement`.

    `spans` is an array of structs with `start` and exclusive `end` in code points, sorted by start. If there are no
    spans, the text is returned unchanged.
    """
    past_end = F.length(text) + 1
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest)),
        F.concat(spans["start"], F.array(past_end)),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )

    def extract_gaps(utf32_text: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            gap_bytes = F.substring(utf32_text, 4 * gap["start"] + 1, 4 * gap["length"])
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        return F.transform(F.filter(gaps, lambda gap: gap["length"] >= 0), decode_gap)

    # A fixed-width encoding allows slicing by offset without scanning the text from the start.
    replaced = F.array_join(bind(F.encode(text, "UTF-32"), extract_gaps), replacement)
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
