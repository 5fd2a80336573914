"""Fit, persist and load a Katz backoff model, and score documents with it."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.execution import short_lived_shuffles, ship_package_to_workers
from reelmart.llm.katz import parcels
from reelmart.llm.katz.estimation import EstimationJob
from reelmart.llm.katz.scoring import score_blocks
from reelmart.llm.katz.tables import OrderMetadata, Sharding
from reelmart.llm.katz.vocabulary import (
    WordCounts,
    count_words,
    encode,
    split_into_blocks,
)
from reelmart.storage import files
from reelmart.storage.scratch import scratch_folder, scratch_scope

ORDER = 3
# Approximate maximum number of training tokens whose n-grams one task holds at a time.
SHARD_TOKENS = 1_000_000

# Workers constantly allocate and free multi-megabyte arrays. These glibc malloc settings let them reuse that memory
# and avoid repeated page faults. Values set through spark.executorEnv take precedence.
_WORKER_ENVIRONMENT = {
    "MALLOC_MMAP_MAX_": "0",
    "MALLOC_TRIM_THRESHOLD_": str(256 * 2**20),
}


def _materialize_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    spark = docs.sparkSession
    ship_package_to_workers(spark)
    for name, value in _WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    return parcels.store(
        split_into_blocks(docs, is_training), scratch_folder(spark, "word_blocks")
    )


@dataclass(frozen=True)
class KatzModel:
    """A model persisted in `folder` as a `vocabulary` table, partitioned `ngrams` tables and these fields in JSON."""

    folder: str
    word_counts: WordCounts
    directories: list[OrderMetadata]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = ORDER,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "KatzModel":
        """Train on every token of every row, including duplicate rows, and save the model to a new shared folder."""
        with scratch_scope(), short_lived_shuffles(docs.sparkSession):
            return _fit(docs, F.lit(True), folder, order, shard_tokens)[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        order_metadata = [
            OrderMetadata(**entry | {"sharding": Sharding(**entry["sharding"])})
            for entry in metadata["directories"]
        ]
        return cls(folder, WordCounts(**metadata["word_counts"]), order_metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's integer `doc_id` and its `score`, the base-10 log probability of its full text.

        Tokens are the ASCII-lowercased words followed by an end token. `n_tokens` counts all tokens and `n_known`
        those in the vocabulary; out-of-vocabulary tokens all map to a single unknown word. `unigram_score` is the
        base-10 log probability under a unigram model with additive smoothing of 0.5.

        A null or empty text consists of just the end token. Rows with null or duplicate ids are scored normally, and
        identical texts get exactly the same score. Other columns are not read, and an empty input returns no rows. A
        model trained on no data scores every text as 0.
        """
        spark = docs.sparkSession
        corpus_folder = scratch_folder(spark, "encoded_blocks")
        with short_lived_shuffles(spark):
            with scratch_scope():
                vocabulary = spark.read.parquet(f"{self.folder}/vocabulary")
                corpus = parcels.store(
                    encode(_materialize_blocks(docs, F.lit(False)), vocabulary),
                    corpus_folder,
                )
            return score_blocks(
                corpus, self.folder, self.word_counts, self.directories
            ).drop("learned")


def _fit(
    docs: DataFrame, is_training: Column, folder: str, order: int, shard_tokens: int
) -> tuple[KatzModel, DataFrame]:
    """Fit the model and return it along with all documents encoded with its vocabulary."""
    if order < 2:
        raise ValueError("A backoff model needs an order of at least 2.")
    spark = docs.sparkSession
    corpus_folder = scratch_folder(spark, "encoded_blocks")
    with scratch_scope():
        blocks = _materialize_blocks(docs, is_training)
        vocabulary = parcels.store(count_words(blocks), f"{folder}/vocabulary")
        corpus = parcels.store(encode(blocks, vocabulary), corpus_folder)
    word_counts = WordCounts.of(vocabulary)
    model = KatzModel(
        folder,
        word_counts,
        EstimationJob(word_counts, order, shard_tokens, folder).run(corpus),
    )
    files.create_file(spark, f"{folder}/model.json", json.dumps(asdict(model)).encode())
    return model, corpus


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    folder: str,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[KatzModel, DataFrame]:
    """Fit on rows matching `is_training` and score all rows, reading the text once. `learned` flags training rows."""
    with short_lived_shuffles(docs.sparkSession):
        model, corpus = _fit(docs, is_training, folder, order, shard_tokens)
        return model, score_blocks(corpus, folder, model.word_counts, model.directories)
