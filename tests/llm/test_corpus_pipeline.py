"""Tests that each pipeline stage operates on the previous stage's output. The credential used here is fake."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_document_table,
    documents,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)

FAKE_SECRET = "password=made-up-for-this-test"


def test_pipeline_end_to_end(spark, tmp_path):
    texts = {seed: generate_prose(seed, 60) for seed in range(200)}
    texts |= {
        200: f"{generate_prose(200, 60)} {FAKE_SECRET} end",
        201: generate_prose(201, 4_000),
    }
    expected_ids = set(texts)
    texts |= {
        300: None,
        301: "too short",
        302: generate_prose(302, 60).upper(),
        400: texts[7],
        401: f"{texts[201]} more",
    }
    rows = [
        (doc_id, text, "en", "rare" if doc_id < 20 else "hot", len(text or ""))
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        make_document_table([*rows, rows[9]]), tmp_path / "documents.parquet"
    )

    packed = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "stages")
    ).collect()
    filtered, deduped, redacted, mixed, _ = (
        pq.read_table(tmp_path / "stages" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    )
    assert sorted(row["doc_id"] for row in filtered) == sorted(
        [*expected_ids, 9, 400, 401]
    )
    assert sorted(row["doc_id"] for row in deduped) == sorted(expected_ids)
    expected_redacted = {
        doc_id: texts[doc_id].replace(FAKE_SECRET, "[REDACTED]")
        for doc_id in expected_ids
    }
    assert {row["doc_id"]: row["text"] for row in redacted} == expected_redacted
    assert all(row["n_chars"] == len(row["text"]) for row in redacted) and all(
        row in redacted for row in mixed
    )
    assert sum(row["source"] == "rare" for row in mixed) > 2 * 20
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row["doc_id"] for row in mixed
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    pq.write_table(
        make_document_table(
            [(doc_id, generate_prose(doc_id, 30)) for doc_id in range(9)]
        ),
        tmp_path / "documents.parquet",
    )
    output_dir = tmp_path / "100%25 stages"
    started_stages = []
    failing_stages = {"second"}

    def make_stage(name: str, condition: str):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(
                "raise_error(text) IS NULL" if name in failing_stages else condition
            )

        return name, apply

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first", "doc_id > 2"), make_stage("second", "doc_id < 6")],
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    failing_stages.clear()
    for _ in range(2):
        result_df = corpus_pipeline.run(
            spark, str(tmp_path), str(output_dir), resume=True
        )
        assert sorted(row.doc_id for row in result_df.collect()) == [3, 4, 5]
    assert started_stages == ["first", "second", "second"]
    assert sorted(stage_dir.name for stage_dir in output_dir.iterdir()) == [
        "first",
        "second",
        "second.2",
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))


def test_empty_input_returns_no_sequences(spark, tmp_path):
    pq.write_table(make_document_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("stage", "rows_out"),
    [
        ("quality_rules", 7),
        ("simhash_near_dedup", 11),
        ("secret_scan", 17),
        ("source_mixing", None),
    ],
)
def test_stage_handles_edge_case_rows_and_returns_document_columns(
    spark, stage, rows_out
):
    rows = with_edge_case_rows([generate_prose(1, 40), generate_prose(2, 20_000)])
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, with_conflicting_columns(documents(spark, rows)), "unused"
    )
    result_rows = [tuple(row) for row in result_df.collect()]
    assert result_df.columns == DOCUMENT_SCHEMA.names and set(result_rows) <= {
        (*row, None, None, None) for row in rows
    }
    assert result_rows and rows_out in (None, len(result_rows))


def test_packing_handles_edge_case_rows(spark):
    rows = with_edge_case_rows([generate_prose(1, 40), generate_prose(2, 20_000)])
    packed_df = corpus_pipeline.pack(
        spark, with_conflicting_columns(documents(spark, rows)), "unused"
    )
    assert Counter(
        row.doc_id for row in packed_df.filter("piece = 0").collect()
    ) == Counter(doc_id for doc_id, _ in rows)
