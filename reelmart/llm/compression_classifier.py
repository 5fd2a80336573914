"""Compression-based text quality classifier.

One zstandard dictionary is trained per class. A text's *margin* is the number of bytes that the good dictionary
saves over the bad one, per byte of text. Platt scaling converts the margin to a probability (Platt, 1999). It is
fitted on out-of-fold margins to avoid leakage, because a dictionary compresses its own training data unusually well.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.execution import ship_package_to_workers
from reelmart.llm.sampling import SampleBounds, draw_sample, project_text_metadata
from reelmart.llm.text import text_or_empty
from reelmart.operators.joins import skew_join
from reelmart.storage.scratch import materialize, scratch_scope

GOOD, BAD = 1, 0

DICTIONARY_BYTES = 2**20
COMPRESSION_LEVEL = 6
CALIBRATION_FOLDS = 4
# Smooth each margin with this many extra bytes at the prior margin, since very short texts yield no savings either way.
_DAMPING_BYTES = 32
_NEWTON_STEPS = 50


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, texts, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on, so fall back to using the raw texts as the dictionary.
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _compute_savings(
    good_dictionary: bytes, bad_dictionary: bytes, texts: Iterable[bytes]
) -> np.ndarray:
    """Return a (2, n) array of the bytes saved by the good dictionary over the bad one, and the text lengths."""
    compress_good = _build_compressor(good_dictionary).compress
    compress_bad = _build_compressor(bad_dictionary).compress
    return (
        np.array(
            [
                (len(compress_bad(text)) - len(compress_good(text)), len(text))
                for text in texts
            ]
        )
        .reshape(-1, 2)
        .T
    )


def _margins(savings: np.ndarray, prior_margin: float) -> np.ndarray:
    saved, length = savings
    return (saved + _DAMPING_BYTES * prior_margin) / (length + _DAMPING_BYTES)


def _compute_out_of_fold_savings(
    good: list[bytes], bad: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the savings for the good and bad texts using dictionaries trained on the other folds."""

    def exclude_fold(texts: list[bytes], fold: int) -> list[bytes]:
        return [text for i, text in enumerate(texts) if i % CALIBRATION_FOLDS != fold]

    good_savings, bad_savings = [], []
    for fold in range(CALIBRATION_FOLDS):
        dictionaries = _train_dictionary(exclude_fold(good, fold)), _train_dictionary(
            exclude_fold(bad, fold)
        )
        good_savings.append(
            _compute_savings(*dictionaries, good[fold::CALIBRATION_FOLDS])
        )
        bad_savings.append(
            _compute_savings(*dictionaries, bad[fold::CALIBRATION_FOLDS])
        )
    return np.hstack(good_savings), np.hstack(bad_savings)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(
    good: np.ndarray, bad: np.ndarray, good_prior: float
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, weighting each class by its share of all labels."""
    class_sizes = [len(good), len(bad)]
    features = np.column_stack([np.concatenate([good, bad]), np.ones(sum(class_sizes))])
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    targets = np.repeat(
        [(len(good) + 1) / (len(good) + 2), 1 / (len(bad) + 2)], class_sizes
    )
    weights = np.repeat(
        [good_prior / len(good), (1 - good_prior) / len(bad)], class_sizes
    )

    def log_loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predictions = _sigmoid(features @ coefs)
        hessian = (features.T * weights * predictions * (1 - predictions)) @ features
        step = (
            np.linalg.pinv(hessian) @ features.T @ (weights * (targets - predictions))
        )
        # Use a line search, since an outlier margin can make a full Newton step overshoot.
        coefs = min(
            (coefs + step / 2**halvings for halvings in range(10)), key=log_loss
        )
    return float(coefs[0]), float(coefs[1])


@dataclass(frozen=True)
class CompressionClassifier:
    good_dictionary: bytes
    bad_dictionary: bytes
    usual_margin: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
    ) -> "CompressionClassifier":
        """Train on a sample, within `bounds`, of the documents whose `quality` in `labels` is 1 (good) or 0 (bad).

        Other labels and null ids are ignored, labels and texts are deduplicated, and a document with both labels is
        included in both classes. If either class has no texts, every score is the smoothed fraction of good labels.
        """
        valid_labels = labels.select("doc_id", F.col("quality").alias("label")).filter(
            F.col("label").isin(GOOD, BAD)
        )
        with scratch_scope():
            candidates = materialize(
                skew_join(
                    project_text_metadata(docs, "doc_id"),
                    valid_labels.distinct(),
                    "doc_id",
                ),
                "labelled",
            )
            good_count, total_count = candidates.agg(
                F.count_if(F.col("label") == GOOD), F.count("*")
            ).first()
            sample = draw_sample(candidates, docs, bounds)
        good, bad = (
            [text.encode() for text in sample.get(label, [])] for label in (GOOD, BAD)
        )
        good_prior = (good_count + 1) / (total_count + 2)
        if not good or not bad:
            return cls(b"", b"", 0.0, 0.0, float(np.log(good_prior / (1 - good_prior))))
        savings = _compute_out_of_fold_savings(good, bad)
        prior_margin = float(
            np.dot(
                [good_prior, 1 - good_prior],
                [np.median(saved / length) for saved, length in savings],
            )
        )
        coefs = _calibrate(
            *[_margins(class_savings, prior_margin) for class_savings in savings],
            good_prior
        )
        return cls(
            _train_dictionary(good), _train_dictionary(bad), prior_margin, *coefs
        )

    def probabilities(self, texts: Iterable[bytes]) -> np.ndarray:
        savings = _compute_savings(self.good_dictionary, self.bad_dictionary, texts)
        return _sigmoid(
            self.slope * _margins(savings, self.usual_margin) + self.intercept
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite a `score` column with the probability that each document is good.

        The score depends only on the full text, so duplicate texts get the same score. Null text is treated as empty,
        and empty text gets `usual_margin`. Other columns pass through, and empty input produces empty output.
        """

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(text.as_py() for text in texts))

        ship_package_to_workers(docs.sparkSession)
        return docs.withColumn("score", score_udf(text_or_empty().cast("binary")))
