"""Queries that run each corpus operator on the full tables in a data directory, as functions of `(spark, data_dir)`.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and `embeddings`
(vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.chunk_dedup import remove_repeated_passages
from reelmart.llm.compression_classifier import CompressionClassifier
from reelmart.llm.katz import fit_and_score
from reelmart.llm.language_id import LanguageIdentifier
from reelmart.llm.mixing import mix_sources
from reelmart.llm.packing import SEQUENCE_LENGTH, pack_pieces
from reelmart.llm.quality_rules import REPEATED_PASSAGES, TOO_SHORT, apply_quality_rules
from reelmart.llm.secret_scan import BASE_RULES, find_secrets
from reelmart.llm.simhash import find_near_duplicate_groups
from reelmart.llm.threshold_search import quantize, top_k_search
from reelmart.llm.tokenizing import tokenize_into_pieces
from reelmart.storage.scratch import scratch_folder

GOOD_SCORE = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
QUERY_STRIDE = 50
NEIGHBOURS = 5
VECTOR_SCALE = 256


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `n_folds` equals `fold`. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on the 80% that are not `held_out`."""
    model, scores = fit_and_score(
        read_table(spark, data_dir),
        ~_in_fold(1, 5),
        scratch_folder(spark, "katz_model"),
    )
    return scores.select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.word_counts.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures and rule results; `base_failed` flags those that are too short or repetitive."""
    base_rules = F.array(F.lit(TOO_SHORT.name), F.lit(REPEATED_PASSAGES.name))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(read_table(spark, data_dir)).select(
        "doc_id",
        *[f"quality.measures.{name}" for name in measures],
        F.arrays_overlap("quality.failed_rules", base_rules).alias("base_failed"),
        "quality.kept",
        F.array_join("quality.failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the 75% of labels not `held_out`."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, 4)
    classifier = CompressionClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= GOOD_SCORE).cast("int")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 75% that are not `held_out`."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    columns = [
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.ambiguous",
    ]
    return predictions.select("doc_id", held_out.alias("held_out"), *columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    lengths = F.transform(
        "removed_spans", lambda span: (span.end - span.start).cast("long")
    )
    formatted_spans = F.transform(
        "removed_spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        (F.size("removed_spans") > 0).alias("has_repeats"),
        F.aggregate(
            lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
        ).alias("removed_chars"),
        F.array_join(formatted_spans, ",").alias("removed_spans"),
        "text",
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_LENGTH, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_layout` of all documents."""
    return packing_layout(read_table(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one epoch of the corpus in random order, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest inner product after quantization."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )
