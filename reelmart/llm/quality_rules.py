"""Heuristic quality rules: a table of thresholds compiled into a single projection of built-in functions.

The measures follow the filters of Rae et al., "Scaling Language Models" (2021). Each document is evaluated
independently, so there is no shuffle, and no Python runs on the executors.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.text import WORD_PATTERN, bind, text_or_empty, words

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from have or not an but
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an
    de la le et les des en un du une que est pour qui dans par pas au sur avec à il ne se ce
    de la que el en y a los del se las por un para con no una su al es lo como más o
""".split()


@dataclass(frozen=True)
class Threshold:
    """A rule requiring `measure`, or its ratio to the measure `per`, to be between `least` and `most` inclusive.

    A ratio with a zero denominator is treated as 0.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, measures: Column) -> Column:
        value = measures[self.measure]
        if self.per:
            value = F.zeroifnull(F.try_divide(value, measures[self.per]))
        too_low = F.lit(False) if self.least is None else value < self.least
        too_high = F.lit(False) if self.most is None else value > self.most
        return too_low | too_high


TOO_SHORT = Threshold("too_short", "n_words", least=20)
REPEATED_PASSAGES = Threshold(
    "repeated_passages", "n_repeat_words", per="n_words", most=0.3
)

THRESHOLDS = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Threshold("word_length", "word_chars", per="n_words", least=3, most=10),
    Threshold("symbols", "n_symbols", per="n_words", most=0.1),
    Threshold("stop_words", "n_stop_words", per="n_words", least=0.02),
    Threshold("capitals", "n_capitals", per="word_chars", most=0.4),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Threshold("short_lines", "n_words", per="n_lines", least=2),
)


def _window_hashes(all_words: Column) -> Column:
    """Hash each sliding window of words by combining the hashes of shorter windows, to avoid building its text."""

    def make_hash_combiner(step: int) -> Callable[[Column], Column]:
        return lambda prev_hashes: F.zip_with(
            prev_hashes,
            F.slice(prev_hashes, step + 1, F.size(prev_hashes)),
            lambda left, right: F.xxhash64(left, right),
        )

    hashes = F.transform(all_words, lambda word: F.xxhash64(word))
    window_size = 1
    while window_size < REPEAT_WINDOW:
        step = min(window_size, REPEAT_WINDOW - window_size)
        hashes = bind(hashes, make_hash_combiner(step))
        window_size = window_size + step
    return F.slice(
        hashes, 1, F.greatest(F.size(all_words) - REPEAT_WINDOW + 1, F.lit(0))
    )


def _window(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the start offsets, ascending, of windows with a duplicate key. Sorting makes duplicates adjacent."""

    def find_duplicates(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)
            next_window = F.get(sorted_windows, index + 1)
            return window["key"].eqNullSafe(prev_window["key"]) | window[
                "key"
            ].eqNullSafe(next_window["key"])

        return F.filter(sorted_windows, is_duplicate)

    return F.sort_array(bind(F.sort_array(windows), find_duplicates)["start"])


def _count_words_in_repeats(all_words: Column) -> Column:
    """Count the words covered by duplicate windows. Only windows with matching hashes are compared by text."""

    def build_text_window(start: Column) -> Column:
        return _window(
            F.concat_ws(" ", F.slice(all_words, start + 1, REPEAT_WINDOW)), start
        )

    def count_covered_words(starts: Column) -> Column:
        # Count each window only up to the start of the next, so overlaps are not counted twice.
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    def count_repeated_words(hashes: Column) -> Column:
        candidates = F.transform(
            _duplicate_window_starts(F.transform(hashes, _window)), build_text_window
        )
        has_candidates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_candidates,
            bind(_duplicate_window_starts(candidates), count_covered_words),
        ).otherwise(0)

    return bind(_window_hashes(all_words), count_repeated_words)


def _compute_measures(
    text: Column, all_words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(all_words),
        "word_chars": F.length(F.concat_ws("", all_words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(all_words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(all_words),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a `quality` struct to every row, replacing any existing column of that name.

    Its `measures` are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`, `n_stop_words`,
    `n_lines` (lines containing a word), `n_dup_lines` (those duplicating an earlier line) and `n_repeat_words` (words
    in 8-word windows that occur more than once). `failed_rules` lists the violated rules in `thresholds` order, and
    `kept` is true if there are none. A value exactly on a threshold passes.

    A null text is treated as empty and fails as too short. Texts are not truncated, duplicate rows get the same
    result, other columns pass through including nulls, and empty input produces empty output.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measures = bind(
        words(text),
        lambda doc_words: bind(
            lines,
            lambda doc_lines: _compute_measures(text, doc_words, doc_lines, stop_words),
        ),
    )

    def evaluate_rules(doc_measures: Column) -> Column:
        names = [
            F.when(threshold.broken(doc_measures), threshold.name)
            for threshold in thresholds
        ]
        failed = F.array_compact(F.array(*names).cast("array<string>"))
        return F.struct(
            doc_measures.alias("measures"),
            failed.alias("failed_rules"),
            (F.size(failed) == 0).alias("kept"),
        )

    # Emit the struct from a generator so that it is computed once, even if a downstream filter also reads it.
    return docs.withColumn(
        "quality", F.explode(F.transform(F.array(measures), evaluate_rules))
    )
