import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reelmart.llm import queries, sql
from reelmart.llm.quality_rules import Threshold, apply_quality_rules
from tests.llm.support import (
    assert_matches_corpus_sql,
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
    words_of,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    get_sample_dir,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a ", "b ", "é#\n", "a\r\n", "\n", " \n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    rows = with_edge_case_rows(
        [
            *texts,
            "a " * 8,
            "a " * 9,
            generate_prose(1, 50_000) * 2,
            "x" * 500_000 + " y",
        ]
    )
    result_df = apply_quality_rules(with_conflicting_columns(documents(spark, rows)))
    metrics_df = result_df.select(
        "doc_id", "row", *[f"quality.measures.{name}" for name in METRIC_COLUMNS]
    )
    assert_rows_equal(
        metrics_df,
        [(doc_id, "extra", *reference_metrics(text)) for doc_id, text in rows],
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: F.pmod(F.hash(*cols), F.lit(3)))
    rows = list(
        enumerate(
            [
                generate_prose(1, 60),
                f"{generate_prose(2, 9)} {generate_prose(3, 30)} {generate_prose(2, 9)}",
            ]
        )
    )
    metrics_df = apply_quality_rules(documents(spark, rows)).select(
        "doc_id", "quality.measures.n_repeat_words"
    )
    assert_rows_equal(metrics_df, [(0, 0), (1, 18)])


def test_rules_reject_violations_and_thresholds_are_inclusive(spark):
    valid_text = generate_prose(3, 100)
    passage = generate_prose(4, 15)
    failed_rules_by_text = {
        valid_text: [],
        generate_prose(3, 20): [],
        generate_prose(3, 19): ["too_short"],
        f"{passage} {generate_prose(5, 70)} {passage}": [],
        f"{passage} {generate_prose(5, 69)} {passage}": ["repeated_passages"],
        valid_text + "x" * 500: ["word_length"],
        valid_text + "#" * 10: [],
        valid_text + "#" * 11: ["symbols"],
        re.sub(r"\b(the|of|and|with)\b", "zik", valid_text): ["stop_words"],
        valid_text.upper(): ["capitals"],
        "\nagain\nagain\n".join(valid_text.split("\n")): ["repeated_lines"],
        valid_text.replace(" ", "\n"): ["short_lines"],
        None: ["too_short", "word_length", "stop_words", "short_lines"],
    }
    result_df = apply_quality_rules(documents(spark, enumerate(failed_rules_by_text)))
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, failed_rules in enumerate(failed_rules_by_text.values())
    ]
    assert_rows_equal(
        result_df.select("doc_id", "quality.failed_rules", "quality.kept"), expected
    )


def test_supports_custom_thresholds(spark):
    docs = documents(spark, [(1, "ja Ja"), (2, "ja nej nej")])
    swedish_thresholds = [
        Threshold("stop_words", "n_stop_words", per="n_words", least=0.5)
    ]
    assert_rows_equal(
        apply_quality_rules(docs, swedish_thresholds, ["ja"]).select(
            "doc_id", "quality.kept"
        ),
        [(1, True), (2, False)],
    )
    assert apply_quality_rules(docs, [], []).filter("quality.kept").count() == 2
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_filter_computes_metrics_once_without_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        apply_quality_rules(
            queries.read_table(spark, get_sample_dir("sf0.001"))
        ).filter("quality.kept")
    )
    assert plan.count("Generate") == 1 and not re.search(
        "Exchange|Python|Filter.*regexp", plan
    )


def test_query_matches_reference_sql_and_agrees_with_labels(spark):
    result_df = queries.quality_rules(spark, get_sample_dir("sf0.01"))
    assert_matches_corpus_sql(result_df, get_sample_dir("sf0.01"), sql.QUALITY_RULES)
    passed_by_id = dict(
        collect_rows(result_df.filter("NOT base_failed").select("doc_id", "kept"))
    )
    labels = read_sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    matches_label = [
        passed_by_id[doc_id] == bool(quality)
        for doc_id, quality in labels
        if doc_id in passed_by_id
    ]
    assert sum(matches_label) >= 0.98 * len(matches_label)
