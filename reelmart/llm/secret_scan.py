"""Detect and redact credentials in text, using only built-in Spark functions.

A trigram index prefilters candidate documents for each rule, and the rule's regex runs only on those. A rule
with no required trigrams, such as a run of hexadecimal digits, runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm import trigrams
from reelmart.llm.execution import join_to_corpus
from reelmart.llm.text import bind, replace_spans, prefix_scan
from reelmart.storage.scratch import write_scratch

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one `kind` of secret as the leftmost non-overlapping matches of `pattern`.

    A match whose `group` is shorter than `min_length` is dropped but still consumes its text. The pattern must have
    the same semantics in Python, which derives its trigrams, and in Java, which runs it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if trigrams.min_match_length(self.pattern) == 0:
            raise ValueError(f"The pattern of {self.kind} can match empty text.")


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def _find_verified_spans(
    text: Column, rule: SecretRule, rank: int, is_candidate: Column
) -> Column:
    """Return a rule's match spans. Spark does not expose match offsets, so match and gap lengths are summed."""
    pattern = F.lit(rule.pattern)

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    def build_spans(lengths: Column) -> Column:
        offset_deltas = F.zip_with(
            get_lengths(F.split(text, pattern)),
            lengths,
            lambda gap, match: gap + F.zeroifnull(match),
        )
        matches = F.arrays_zip(
            lengths.alias("length"),
            bind(
                offset_deltas,
                lambda deltas: prefix_scan(deltas, lambda acc, prev: acc + prev),
            ).alias("end"),
            get_lengths(F.regexp_extract_all(text, pattern, rule.group)).alias(
                "secret_length"
            ),
        ).cast("array<struct<length:int,end:int,secret_length:int>>")
        return F.transform(
            F.filter(matches, lambda match: match["secret_length"] >= rule.min_length),
            to_span,
        )

    def to_span(match: Column) -> Column:
        start = match["end"] - match["length"]
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end")
        )

    match_lengths = get_lengths(F.regexp_extract_all(text, pattern, 0))
    return F.when(
        is_candidate & text.rlike(rule.pattern), bind(match_lengths, build_spans)
    ).otherwise(F.array())


def _join_candidate_bitmaps(
    docs: DataFrame, queries: list[trigrams.Query], index: DataFrame | None
) -> DataFrame:
    """Wrap each document in a `row` struct and join it to the candidate `bitmaps` of its block."""
    rows = docs.select(
        F.struct("*").alias("row"), trigrams.block_of(F.col("doc_id")).alias("block")
    )
    if not queries:
        return rows
    if index is None:
        index = trigrams.build_trigram_index(
            docs, only=set().union(*[query.trigrams() for query in queries])
        )
    candidates = write_scratch(trigrams.candidates(index, queries), "secret_candidates")
    return join_to_corpus(
        rows,
        candidates.read(docs.sparkSession),
        "block",
        "left",
        candidates.row_count,
        32 + 8 * len(queries),
    )


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a `row` struct along with its detected `secrets`."""
    queries = [trigrams.build_trigram_query(rule.pattern) for rule in rules]
    selective_queries = [query for query in queries if query != trigrams.MATCH_ALL]

    def is_candidate(query: trigrams.Query) -> Column:
        if query not in selective_queries:
            return F.lit(True)
        return trigrams.is_in_bitmap(
            F.col("row.doc_id"), F.col("bitmaps")[selective_queries.index(query)]
        )

    def label_span(span: Column) -> Column:
        kind = F.array(*[F.lit(rule.kind) for rule in rules])[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans_per_rule = [
        _find_verified_spans(F.col("row.text"), rule, rank, is_candidate(query))
        for rank, (rule, query) in enumerate(zip(rules, queries))
    ]
    secrets = F.transform(F.sort_array(F.concat(*spans_per_rule)), label_span)
    return _join_candidate_bitmaps(docs, selective_queries, index).select(
        "row", secrets.alias("secrets")
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` column to every row, replacing any existing column of that name.

    It is an array of `kind`, `start` and exclusive `end`, with zero-based code point offsets. Spans are sorted by
    start, with ties broken by rule order; spans of different kinds may overlap. `index` may be a stored result of
    `build_trigram_index` for the same documents.

    Null and empty texts have no spans, and long texts are scanned in full. A row's result depends only on its text,
    so null or duplicate ids and duplicate rows have no effect. Other columns pass through, and empty input produces
    empty output.
    """
    output_row = F.col("row").withField("secrets", F.col("secrets"))
    return (
        _scan_documents(docs, rules, index)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, replacement: str = REDACTED
) -> DataFrame:
    """Replace each `find_secrets` span with `replacement`. Other texts, including nulls, and columns are unchanged."""
    redacted = replace_spans(F.col("row.text"), F.col("secrets"), replacement)
    return (
        _scan_documents(docs, rules, None)
        .select(F.col("row").withField("text", redacted).alias("row"))
        .select("row.*")
    )
