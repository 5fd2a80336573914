"""Tests for the quality classifier and language identifier, evaluated on held-out documents."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmart.llm import language_id, queries
from reelmart.llm.compression_classifier import CompressionClassifier
from reelmart.llm.language_id import LanguageIdentifier, build_codewords
from reelmart.llm.sampling import SampleBounds, draw_sample, project_text_metadata
from tests.llm.support import (
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, collect_rows, get_sample_dir


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def generate_language_text(language: int, seed: int, num_words: int) -> str:
    """Generate text in a synthetic language. Each language has its own set of syllables."""
    language_rng = random.Random(language)
    text_rng = random.Random(f"{language} {seed}")
    syllables = [
        "".join(
            language_rng.choices(
                "abcdefghijklmnoprstuväßжщ", k=language_rng.randint(2, 3)
            )
        )
        for _ in range(25)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier() -> LanguageIdentifier:
    return LanguageIdentifier.from_texts(
        {
            f"l{language}": [generate_language_text(language, 0, 2_000)]
            for language in range(9)
        }
    )


@pytest.fixture(scope="module")
def falsified_data(tmp_path_factory) -> str:
    """Write a copy of the sample data with corrupted labels, languages and sources for held-out documents."""
    data_dir = tmp_path_factory.mktemp("falsified")
    for name, overrides in {
        "documents": {"lang": "xx", "source": "none"},
        "labels": {"quality": 0},
    }.items():
        table = pq.read_table(f"{get_sample_dir('sf0.01')}/{name}.parquet")
        rows = [
            row | overrides if is_held_out(row["doc_id"]) else row
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_quality_scores_are_accurate_and_calibrated_without_label_leakage(
    spark, falsified_data
):
    rows = collect_rows(queries.quality_scores(spark, get_sample_dir("sf0.01")))
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.7)
        for doc_id, held_out, score, predicted in rows
    )
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    scores, true_labels = np.array(
        [
            (score, labels[doc_id])
            for doc_id, held_out, score, _ in rows
            if held_out and doc_id in labels
        ]
    ).T
    assert ((scores >= 0.7) == true_labels).mean() >= 0.9 and (
        scores[true_labels == 0] < 0.7
    ).mean() >= 0.8
    assert np.square(scores - true_labels).mean() < 0.4 * true_labels.var()
    assert_rows_equal(queries.quality_scores(spark, falsified_data), rows)


def test_edge_case_rows_get_valid_probabilities(spark):
    texts = [
        (
            generate_prose(seed, 80)
            if seed % 2
            else generate_prose(seed, 80).upper().replace(" ", "!! ")
        )
        for seed in range(60)
    ]
    rows = with_edge_case_rows([*texts, generate_prose(61, 100_000)])
    docs = with_conflicting_columns(documents(spark, rows))
    labels = [
        *[(seed, seed % 2) for seed in range(40)] * 2,
        (None, 1),
        (41, None),
        (42, 7),
        (61, 0),
        (999, 0),
    ]
    classifier = CompressionClassifier.fit(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    scored_rows = collect_rows(classifier.score(docs).select("text", "score"))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score == scores[text] <= 1 for text, score in scored_rows
    )
    assert [scores[text] > 0.5 for text in texts[40:]] == [False, True] * 10
    assert scores[None] == scores[""]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (2, 0)], 0.5)]
)
def test_falls_back_to_class_prior_with_too_few_labels(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, "b")])
    classifier = CompressionClassifier.fit(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert classifier.probabilities([b"anything", b""]) == pytest.approx([score] * 2)
    assert classifier.score(documents(spark, [])).isEmpty()


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    rows = [
        (
            seed,
            generate_prose(seed % 150, 10 + seed % 150),
            "rare" if seed < 5 else "hot",
        )
        for seed in range(600)
    ]
    docs = documents(spark, rows)
    bounds = SampleBounds(texts_per_label=40, total_texts=30, total_bytes=20_000)
    label_col = F.col("lang").alias("label")
    samples = [
        draw_sample(project_text_metadata(df, label_col), df, bounds)
        for df in (docs, docs.repartition(7))
    ]
    assert samples[0] == samples[1] and len(samples[0]["rare"]) == 5
    majority_texts = samples[0]["hot"]
    assert (
        10 < len(set(majority_texts)) == len(majority_texts) <= 25
        and sum(map(len, majority_texts)) <= 10_000
    )
    assert set(majority_texts) <= {text for _, text, _ in rows}


def test_language_predictions_are_accurate_without_label_leakage(spark, falsified_data):
    rows = collect_rows(queries.languages(spark, get_sample_dir("sf0.01")))
    true_labels = dict(read_sample_rows("documents", "doc_id", "lang", scale="sf0.01"))
    is_correct = [
        language == true_labels[doc_id]
        for doc_id, held_out, language, *_ in rows
        if held_out
    ]
    assert (
        len(rows) == len(true_labels)
        and len(is_correct) == sum(map(is_held_out, true_labels))
        and np.mean(is_correct) >= 0.99
    )
    assert_rows_equal(queries.languages(spark, falsified_data), rows)


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (3, 2), (4, 4), (5, 8), (9, 13), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codewords = build_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_bit_errors_and_weights_bits_by_reliability(identifier):
    assert (
        identifier.decode(
            5
            * identifier.code[3]
            * np.repeat([-1, 1], [4, identifier.code.shape[1] - 4])
        )[0]
        == "l3"
    )
    binary_model = replace(
        identifier,
        languages=["a", "b"],
        code=np.array([[1, 1], [-1, -1]]),
        reliability=np.full((2, 2), 0.5),
    )
    assert binary_model.decode(np.array([5, -5])) == ("a", 0.5, True)
    assert replace(binary_model, reliability=np.array([[0.2, 0.8]] * 2)).decode(
        np.array([5, -5])
    )[::2] == ("b", False)


def test_identifies_short_texts_in_nine_languages(identifier):
    true_labels = [language for language in range(9) for _ in range(30)]
    predictions = identifier.identify(
        generate_language_text(language, seed + 1, 5)
        for seed, language in enumerate(true_labels)
    )
    assert (
        np.mean(
            [
                predicted == f"l{language}"
                for (predicted, _, _), language in zip(predictions, true_labels)
            ]
        )
        >= 0.97
    )


def test_long_text_is_scored_in_full_regardless_of_chunk_size(identifier, monkeypatch):
    text = (
        f"{generate_language_text(1, 1, 15_000)} {generate_language_text(2, 1, 60_000)}"
    )
    ((language, score, _),) = identifier.identify([text])
    monkeypatch.setattr(language_id, "_STRETCH_LETTERS", 999)
    assert language == "l2" and next(identifier.identify([text]))[1] == pytest.approx(
        score, rel=1e-3
    )


@pytest.mark.parametrize("languages", [[], ["only"], ["one", "two"]])
def test_language_is_undetermined_without_letters_or_training_data(spark, languages):
    labelled_rows = [
        (None, generate_prose(1, 3), language) for language in languages
    ] + [(5, "123", "digits"), (6, None, "null")]
    rows = [*with_edge_case_rows([generate_prose(1, 9)]), *labelled_rows]
    docs = with_conflicting_columns(documents(spark, rows))
    model = LanguageIdentifier.fit(docs if languages else docs.limit(0))
    predictions = collect_rows(
        model.predict(docs).select("text", "language.lang", "language.score")
    )
    assert (
        len(predictions) == len(rows) and model.predict(documents(spark, [])).isEmpty()
    )
    for text, language, score in predictions:
        is_identifiable = languages and any(map(str.isalpha, text or ""))
        assert (
            language in languages and 0 < score <= 1
            if is_identifiable
            else (language, score) == ("und", 0)
        )
