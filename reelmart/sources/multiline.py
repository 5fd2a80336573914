"""Reassemble CSV records that contain quoted line breaks, without reading a whole file in a single task.

Whether a line starts inside quotes depends on all preceding lines. Each file split is therefore parsed speculatively
for both start states, and a window over one row per split then resolves the actual state (Ge, Li, Eilebrecht,
Chandramouli and Kossmann, "Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019).
Only lines containing a quote can change the state, and their text is dropped before it is resolved. The text is read
afterwards, and only needs to be aggregated for multiline records.
Spark's built-in multiline reader cannot split a file, and it rewrites the line endings inside values.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.functions.parsing import ends_inside_quotes, is_well_quoted
from reelmart.operators.joins import flag_matches, skew_join
from reelmart.storage.scratch import materialize, write_scratch

_SPLIT_KEYS = ["split_start", "path"]
# Indexes into the arrays that hold one value per start state: outside quotes or inside quotes.
_OUTSIDE, _INSIDE = _CASES = (0, 1)
# Lines per page. The quote state is recorded at least once per page, so any line can look it up with an equi-join.
_PAGE_LINES = 256


def _page_index() -> Column:
    return F.floor(F.col("position") / _PAGE_LINES)


def _strip_carriage_return(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace `open`, whether each row ends inside quotes for each start state, with its cumulative value.

    A row preserves the state, toggles it, or resets it to a fixed value, which makes earlier rows irrelevant.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_outside = F.col("open")[_OUTSIDE]
    if_inside = F.col("open")[_INSIDE]
    flipped = F.col("_flipped")
    base_state = F.last(
        F.when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(running_window)
    return (
        df.withColumn(
            "_flipped",
            F.count_if(if_outside & ~if_inside).over(running_window) % 2 == 1,
        )
        .withColumn(
            "open",
            F.array(
                *[
                    F.coalesce(base_state, F.lit(case == _INSIDE)) != flipped
                    for case in _CASES
                ]
            ),
        )
        .drop("_flipped")
    )


def _find_marker_lines(lines: DataFrame) -> DataFrame:
    """Return lines that contain a quote or start a page, with both end states and whether each `closes` a record."""
    text = F.col("line_text")
    quote_prefixed = F.concat(F.lit('"'), text)
    is_open = F.array(ends_inside_quotes(text), ends_inside_quotes(quote_prefixed))
    markers = lines.filter(text.contains('"') | (F.col("position") % _PAGE_LINES == 0))
    closes_record = is_well_quoted(_strip_carriage_return(quote_prefixed))
    return markers.select(
        *_SPLIT_KEYS, "position", is_open.alias("open"), closes_record.alias("closes")
    )


def _candidate_quote_states(markers: DataFrame) -> DataFrame:
    """Add the quote states before and after each marker and a running count of `ended` records, within each split."""
    window = Window.partitionBy(_SPLIT_KEYS).orderBy("position")
    ended = [
        F.count_if(~F.col("open")[case]).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        for case in _CASES
    ]
    return _accumulate_quote_state(markers, window).withColumns(
        {
            "was_open": F.coalesce(F.lag("open").over(window), F.lit([False, True])),
            "ended": F.array(*ended),
            "closes_split": F.lead("position").over(window).isNull(),
            "next_mark": F.coalesce(
                F.lead("position").over(window), F.col("position") + _PAGE_LINES
            ),
        }
    )


def _select_by_start_state(column_name: str) -> Column:
    return F.col(column_name)[F.col("case")]


def _resolve_split_start_states(markers: DataFrame) -> DataFrame:
    """Return each split's actual start state (`case`) and the number of records completed earlier in its file."""
    window = Window.partitionBy("path").orderBy("split_start")
    start_state = F.zeroifnull(F.lag("open").over(window)[_OUTSIDE].cast("int"))
    splits = _accumulate_quote_state(markers.filter("closes_split"), window).withColumn(
        "case", start_state
    )
    offset = F.zeroifnull(
        F.sum(_select_by_start_state("ended")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    return splits.select(*_SPLIT_KEYS, "case", offset.alias("records_before"))


def _multiline_record_ranges(lines: DataFrame) -> DataFrame:
    """Return the per-page line ranges (`first` to `last`) of each multiline `record`, flagged `sound` if it closes."""
    markers = materialize(_candidate_quote_states(_find_marker_lines(lines)), "marks")
    ends_record = ~_select_by_start_state("open")
    resolved = skew_join(
        markers,
        materialize(_resolve_split_start_states(markers), "splits"),
        _SPLIT_KEYS,
    )
    record_id = (
        F.col("records_before")
        + _select_by_start_state("ended")
        - ends_record.cast("int")
    )
    segments = resolved.filter(
        _select_by_start_state("was_open") | _select_by_start_state("open")
    ).withColumn("record", record_id)
    flagged = flag_matches(
        segments,
        segments.filter(ends_record & F.col("closes")).select("path", "record"),
        "sound",
    )
    last_position = F.when(ends_record, F.col("position")).otherwise(
        F.col("next_mark") - 1
    )
    page_key = F.struct(*_SPLIT_KEYS, _page_index()).alias("page")
    return flagged.select(
        page_key,
        F.col("position").alias("first"),
        last_position.alias("last"),
        "record",
        "sound",
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return the `path`, `line_text` and `is_first` of each record, given lines split on line feeds only.

    An unmatched quote opens a record that extends to the next quote or the end of the file. A record is therefore
    reassembled, whatever its length, only if its last line closes it properly. Otherwise its lines are returned
    individually, each flagged as a `fragment`.
    """
    record_ranges = write_scratch(_multiline_record_ranges(lines), "stretches")
    text = _strip_carriage_return("line_text").alias("line_text")
    if not record_ranges.row_count:
        return lines.select("path", text, "is_first")

    in_range = (F.col("page") == F.struct(*_SPLIT_KEYS, _page_index())) & F.col(
        "position"
    ).between(F.col("first"), F.col("last"))
    joined = skew_join(lines, record_ranges.read(lines.sparkSession), in_range, "left")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split_start", "position", "line_text"))
    )["line_text"]
    reassembled = (
        joined.filter("sound")
        .groupBy("path", "record", "sound")
        .agg(
            F.array_join(sorted_lines, "\n").alias("line_text"),
            F.bool_or("is_first").alias("is_first"),
        )
    )
    records = (
        joined.filter(~F.col("sound").eqNullSafe(True))
        .select(reassembled.columns)
        .union(reassembled)
    )
    return records.select(
        "path", text, "is_first", F.col("sound").eqNullSafe(False).alias("fragment")
    )
