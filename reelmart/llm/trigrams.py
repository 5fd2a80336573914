"""A trigram inverted index for finding the documents that could match a regular expression.

Each expression is compiled to a Boolean query over the trigrams that any match must contain (Cox, "Regular Expression
Matching with a Trigram Index", 2012). A posting list is a bitmap over document ids, split into 64-bit words, so
intersecting lists is a bitwise AND and the postings of a frequent trigram are never collected into one partition.
Only ASCII trigrams are indexed, in lowercase.
"""

import math
import operator
import re
import string
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of an exact set (the strings a subexpression can match). Larger sets add no constraint to the query.
MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class Query:
    """A Boolean AND (if `needs_all`) or OR over `parts`, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, str) else part.trigrams())
        }

    def evaluate(self, postings: Mapping):
        """Combine the trigrams' bitmaps, or sets, with & and |. Not defined for `MATCH_ALL`."""
        values = [
            postings[part] if isinstance(part, str) else part.evaluate(postings)
            for part in self.parts
        ]
        return reduce(_and if self.needs_all else _or, values)


MATCH_ALL = Query(True, ())


def _and(first, second):
    return (
        first.bitwiseAND(second)
        if isinstance(first, Column)
        else operator.and_(first, second)
    )


def _or(first, second):
    return (
        first.bitwiseOR(second)
        if isinstance(first, Column)
        else operator.or_(first, second)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = [
        part
        for query in queries
        for part in (query.parts if query.needs_all else [query])
    ]
    return Query(True, tuple(dict.fromkeys(parts)))


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(queries))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else Query(False, alternatives)


def _contains_any_query(exact_set: set[str]) -> Query:
    return _any_of(
        Query(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(exact_set)
    )


def _limit_exact_set(exact_set: set[str]) -> set[str] | None:
    return (
        exact_set
        if len(exact_set) <= MAX_EXACT_STRINGS and all(map(str.isascii, exact_set))
        else None
    )


def _concat_exact_sets(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    return (
        heads
        and tails
        and _limit_exact_set({head + tail for head in heads for tail in tails})
    )


def _union_exact_sets(exact_sets: list[set[str] | None]) -> set[str] | None:
    return None if None in exact_sets else _limit_exact_set(set().union(*exact_sets))


def _sequence_exact_set(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_exact_sets, map(_node_exact_set, nodes), {""})


def _node_exact_set(node: tuple) -> set[str] | None:
    """Return all strings that a parsed node can match, in lowercase, or None if there are too many."""
    match node:
        case syntax.LITERAL, code:
            return {chr(code).lower()} if chr(code).isascii() else None
        case syntax.RANGE, (low, high) if high - low < MAX_EXACT_STRINGS:
            return _union_exact_sets(
                [
                    _node_exact_set((syntax.LITERAL, code))
                    for code in range(low, high + 1)
                ]
            )
        case syntax.IN, members:
            return _union_exact_sets([_node_exact_set(member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _union_exact_sets(
                [_sequence_exact_set(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, body):
            return _sequence_exact_set(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_n,
            max_n,
            body,
        ) if (
            max_n <= 3
        ):
            return _union_exact_sets(
                [_sequence_exact_set(list(body) * n) for n in range(min_n, max_n + 1)]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return None


def _inner_query(node: tuple) -> Query:
    """Build the trigram query for a node whose exact set is too large to enumerate."""
    match node:
        case syntax.BRANCH, (_, branches):
            return _any_of(map(_sequence_query, branches))
        case syntax.SUBPATTERN, (*_, body):
            return _sequence_query(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_n,
            _,
            body,
        ) if min_n:
            return _sequence_query(list(body) * min(min_n, 3))
    return MATCH_ALL


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    clauses, current_set = [], {""}
    for node in nodes:
        node_set = _node_exact_set(node)
        if extended_set := _concat_exact_sets(current_set, node_set):
            current_set = extended_set
        else:
            clauses += [
                _contains_any_query(current_set),
                MATCH_ALL if node_set else _inner_query(node),
            ]
            current_set = node_set or {""}
    return _all_of([*clauses, _contains_any_query(current_set)])


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching `pattern` satisfies. Return `MATCH_ALL` if no trigram is required."""
    return _sequence_query(syntax.parse(pattern))


def min_match_length(pattern: str) -> int:
    return syntax.parse(pattern).getwidth()[0]


def block_of(doc_id: Column) -> Column:
    """Return a document's bitmap block index. Rows with equal or null ids share a bit, which only adds candidates."""
    return F.shiftright(F.zeroifnull(doc_id.cast("long")), 6)


def _bit_of(doc_id: Column) -> Column:
    position = F.pmod(F.zeroifnull(doc_id.cast("long")), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def is_in_bitmap(doc_id: Column, bitmap: Column) -> Column:
    """Return whether a document's bit is set in its block's bitmap. A null bitmap is treated as empty."""
    return F.zeroifnull(bitmap).bitwiseAND(_bit_of(doc_id)) != 0


def _build_prefilter_pattern(trigrams: Iterable[str]) -> str:
    """Build a pattern of three character classes that matches all `trigrams`, with some false positives."""
    return "".join(
        f"[{re.escape(''.join(sorted(set(characters))))}]"
        for characters in zip(*trigrams)
    )


def _build_trigram_pattern(trigrams: Collection[str]) -> str:
    """Build a regex matching `trigrams`. Prefilters reject most positions before the full alternation is tried."""
    if not trigrams:
        return "(?!)"
    groups = [
        list(group)
        for _, group in groupby(sorted(trigrams), key=operator.itemgetter(0))
    ]
    num_prefilters = math.isqrt(len(groups))
    prefilters = "|".join(
        _build_prefilter_pattern(chain(*groups[i::num_prefilters]))
        for i in range(num_prefilters)
    )
    exact = "|".join(
        f"{re.escape(group[0][0])}(?:{'|'.join(re.escape(t[1:]) for t in group)})"
        for group in groups
    )
    return f"(?:{prefilters})(?<={exact})"


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Build the posting lists: one row per `trigram` and `block` of 64 ids, with a `bitmap` of the matching documents.

    The full index can be stored and reused for any later rule. For a one-off scan, `only` limits the trigrams indexed.
    """
    pattern = r"\p{ASCII}{3}" if only is None else _build_trigram_pattern(only)
    matches = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?i)(?=({pattern}))"), 1)
    )
    trigram = F.translate("spelling", string.ascii_uppercase, string.ascii_lowercase)
    return (
        docs.select("doc_id", F.explode(matches).alias("spelling"))
        .groupBy(trigram.alias("trigram"), block_of(F.col("doc_id")).alias("block"))
        .agg(F.bit_or(_bit_of(F.col("doc_id"))).alias("bitmap"))
    )


def candidates(index: DataFrame, queries: list[Query]) -> DataFrame:
    """Return each `block` that has candidates, with a `bitmaps` array marking the documents that satisfy each query."""
    trigrams = sorted(set().union(*[query.trigrams() for query in queries]))
    posting_map = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap")))
    blocks = (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(posting_map.alias("lists"))
    )
    postings = {
        trigram: F.zeroifnull(F.try_element_at("lists", F.lit(trigram)))
        for trigram in trigrams
    }
    results = blocks.select(
        "block",
        F.array(*[query.evaluate(postings) for query in queries]).alias("bitmaps"),
    )
    return results.filter(F.exists("bitmaps", lambda bitmap: bitmap != 0))
