"""From raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
return exactly the `documents` columns and drop any extra input columns. Nulls in `doc_id`, `lang`, `source` and
`n_chars` are preserved, text is never truncated, and empty input produces empty output.
"""

import argparse
from itertools import count
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.execution import short_lived_shuffles
from reelmart.llm.mixing import mix_sources
from reelmart.llm.quality_rules import apply_quality_rules
from reelmart.llm.queries import packing_layout, read_table
from reelmart.llm.secret_scan import redact_secrets
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.session import build_session
from reelmart.storage import files
from reelmart.storage.parquet import Snapshot
from reelmart.storage.scratch import scratch_folder, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null or empty text. Duplicate rows pass or fail together."""
    return (
        apply_quality_rules(docs.select(COLUMNS)).filter("quality.kept").select(COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group (lowest id). Texts with no words form one group."""
    return drop_near_duplicates(docs.select(COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update non-null `n_chars` to the new text length. No rows are dropped."""
    redacted = redact_secrets(docs.select(COLUMNS))
    text_length = F.coalesce(F.length("text"), "n_chars")
    return redacted.withColumn(
        "n_chars", F.when(F.col("n_chars").isNotNull(), text_length)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so each source's share is proportional to the square root of its size. Upsampled rows keep their id."""
    return mix_sources(docs.select(COLUMNS)).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks, including duplicates, into training sequences. Null text yields only an EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def _find_attempt_folder(spark: SparkSession, folder: str) -> tuple[str, bool]:
    """Return `(path, is_complete)` for the first attempt folder of a stage that is complete or does not exist yet."""
    for attempt in count(1):
        path = folder if attempt == 1 else f"{folder}.{attempt}"
        pattern = files.uri_to_escaped_glob(quote(path))
        is_complete = files.exists(spark, f"{pattern}/_SUCCESS")
        if is_complete or not files.exists(spark, pattern):
            return path, is_complete


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage is checkpointed as Parquet to a new folder, `<output_dir>/<name>`, and read back, so losing an executor
    never forces an earlier stage to be recomputed. `output_dir` defaults to a folder in the shared scratch space.

    With `resume`, stages completed by an interrupted run on the same documents are skipped. Incomplete output is
    left untouched, and the retry is written to a sibling folder (`<name>.2` and so on).
    """
    output_dir = output_dir or scratch_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        folder = f"{output_dir}/{name}"
        folder, is_complete = (
            _find_attempt_folder(spark, folder) if resume else (folder, False)
        )
        if is_complete:
            docs = spark.read.parquet(folder)
            continue
        with scratch_scope(), short_lived_shuffles(spark):
            docs = Snapshot.write(stage(spark, docs, sf_dir), folder).read(spark)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="shared folder in which each stage gets a new subfolder",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run has finished",
    )
    args = parser.parse_args()
    packed = run(build_session(), args.data, args.output, args.resume)
    chunk_count, sequence_count = packed.agg(
        F.count("*"), F.max("sequence_id") + 1
    ).first()
    print(f"{chunk_count} pieces in {sequence_count or 0} sequences")


if __name__ == "__main__":
    main()
