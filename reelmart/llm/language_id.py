"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a binary codeword, and each bit has a logistic classifier over hashed character n-grams. A text is
assigned the language whose codeword has the lowest loss given the classifiers' margins. Each bit's loss is weighted
by its reliability for that language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.execution import ship_package_to_workers
from reelmart.llm.sampling import SampleBounds, draw_sample, project_text_metadata

UNDETERMINED = "und"

LONGEST_GRAM = 4
HASH_BITS = 18
# Train on snippets of this many letters so that the classifiers stay accurate on short texts.
SNIPPET_LETTERS = 16
# A prediction is ambiguous if the top two probabilities differ by less than this.
LEAST_LEAD = 0.5

_EPOCHS = 2
_BATCH_SNIPPETS = 512
_LEARNING_RATE = 0.15
_VALIDATION_STRIDE = 10
# Long texts are scored in chunks of this many letters, and the chunk margins are summed.
_STRETCH_LETTERS = 2**16
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_GAP = ord(" ")


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else _GAP for char in characters),
        np.uint32,
    )


def _normalize_letters(text: str) -> np.ndarray:
    """Return the text's letters as lowercase code points, with one space after each run of letters."""
    folded = _build_case_fold_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    ]
    is_letter = folded != _GAP
    return folded[1:][is_letter[1:] | is_letter[:-1]]


def _iter_ngram_hashes(letters: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each chunk, the hashes of the n-grams ending at each letter, with one row per n-gram length."""
    padded = np.concatenate([np.full(LONGEST_GRAM - 1, _GAP, np.uint32), letters])
    for start in range(0, len(letters), _STRETCH_LETTERS):
        length = min(_STRETCH_LETTERS, len(letters) - start)
        hashes = np.empty((LONGEST_GRAM, length), np.uint32)
        running_hash = np.uint32(0)
        for lag in range(LONGEST_GRAM):
            offset = start + LONGEST_GRAM - 1 - lag
            running_hash = hashes[lag] = (
                running_hash + padded[offset : offset + length]
            ) * _GOLDEN_RATIO_32
        yield hashes >> (32 - HASH_BITS)


def build_codewords(languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for few languages, or a balanced random code for many."""
    if languages <= 5:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return 2.0 * (splits >> np.arange(languages)[:, None] & 1) - 1
    rng = np.random.default_rng(languages)
    balanced_splits = np.tile(
        (-1.0) ** np.arange(languages)[:, None], math.ceil(10 * math.log2(languages))
    )
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(languages, 1)].max(),
    )


def _featurize_snippets(texts: list[str]) -> np.ndarray:
    """Return one feature row per snippet. The last snippet is padded by wrapping around to the start."""
    letters = _normalize_letters(" ".join(texts))
    padded = np.resize(
        letters, math.ceil(len(letters) / SNIPPET_LETTERS) * SNIPPET_LETTERS
    )
    return np.hstack(list(_iter_ngram_hashes(padded))).T.reshape(
        -1, SNIPPET_LETTERS * LONGEST_GRAM
    )


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / _BATCH_SNIPPETS))


def _train_bit_classifiers(snippets: list[np.ndarray], code: np.ndarray) -> np.ndarray:
    """Train the bit classifiers with AdaGrad and return one weight column per bit. Languages are weighted equally."""
    class_sizes = np.array([len(lang_snippets) for lang_snippets in snippets])
    features = np.vstack(snippets)
    labels = np.repeat(np.arange(len(class_sizes)), class_sizes)
    weights = np.zeros((2**HASH_BITS, code.shape[1]), np.float32)
    squared_grad_sums = np.ones_like(weights)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for batch in _split_into_batches(rng.permutation(len(features))):
            targets = code[labels[batch]]
            sample_weights = class_sizes.mean() / class_sizes[labels[batch], None]
            residuals = (
                sample_weights
                * targets
                * np.exp(
                    -np.logaddexp(0, targets * weights[features[batch]].sum(axis=1))
                )
            )
            active_features, inverse = np.unique(
                features[batch].ravel(), return_inverse=True
            )
            gradient = np.empty((len(active_features), code.shape[1]))
            for bit in range(code.shape[1]):
                gradient[:, bit] = np.bincount(
                    inverse, np.repeat(residuals[:, bit], features.shape[1])
                )
            squared_grad_sums[active_features] += gradient**2
            weights[active_features] += (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_features])
            )
    return weights


def _compute_bit_reliability(
    snippets: np.ndarray, codeword: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each bit classifier's smoothed accuracy on one language's snippets, normalized to sum to 1."""
    n_correct = 1 + sum(
        (weights[batch].sum(axis=1) * codeword > 0).sum(axis=0)
        for batch in _split_into_batches(snippets)
    )
    return n_correct / n_correct.sum()


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, bounds: SampleBounds = SampleBounds(total_bytes=2**21)
    ) -> "LanguageIdentifier":
        """Fit on a sample, limited by `bounds`, of the rows that have a `lang` and a `text` containing letters."""
        sample = draw_sample(
            project_text_metadata(docs, F.col("lang").cast("string").alias("label")),
            docs,
            bounds,
        )
        return cls.from_texts(sample)

    @classmethod
    def from_texts(cls, sample: dict[str, list[str]]) -> "LanguageIdentifier":
        languages = sorted(
            language
            for language, texts in sample.items()
            if any(map(str.isalpha, "".join(texts)))
        )
        code = build_codewords(len(languages))
        if len(languages) < 2:
            return cls(languages, code, np.zeros((2**HASH_BITS, 0), np.float32), code)
        snippets = [_featurize_snippets(sample[language]) for language in languages]
        holdout = slice(_VALIDATION_STRIDE - 1, None, _VALIDATION_STRIDE)
        weights = _train_bit_classifiers(
            [np.delete(features, holdout, axis=0) for features in snippets], code
        )
        validation = [
            features[holdout] if len(features) >= _VALIDATION_STRIDE else features
            for features in snippets
        ]
        return cls(
            languages,
            code,
            weights,
            np.array(
                [
                    _compute_bit_reliability(*pair, weights)
                    for pair in zip(validation, code)
                ]
            ),
        )

    def _margins(self, letters: np.ndarray) -> np.ndarray:
        """Return each bit classifier's margin, averaged per snippet if the text is longer than one snippet."""
        total = np.zeros(self.code.shape[1])
        for features in _iter_ngram_hashes(letters):
            total += np.ones(features.size, np.float32) @ self.weights.take(
                features.ravel(), axis=0
            )
        return total * min(1, SNIPPET_LETTERS / len(letters))

    def decode(self, margins: np.ndarray) -> tuple[str, float, bool]:
        """Return the language with the lowest loss, its probability and whether the prediction is ambiguous."""
        losses = (self.reliability * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        # Two codewords differ in about half of their bits, so twice the loss difference is one classifier's log-odds.
        odds = np.exp(2 * (losses.min() - losses))
        top_prob, second_prob = np.sort(np.append(odds / odds.sum(), 0))[:-3:-1]
        return (
            self.languages[losses.argmin()],
            float(top_prob),
            bool(top_prob - second_prob < LEAST_LEAD),
        )

    def identify(
        self, texts: Iterable[str | None]
    ) -> Iterator[tuple[str, float, bool]]:
        for text in texts:
            letters = _normalize_letters(text or "")
            yield (
                self.decode(self._margins(letters))
                if len(letters) and self.languages
                else (UNDETERMINED, 0.0, False)
            )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add a `language` struct of `lang`, `score` and `ambiguous`, replacing any existing column of that name.

        The prediction depends only on the full text, so duplicate texts get the same result. Ties between languages
        are broken alphabetically. Null texts and texts without letters are labelled `und` with score 0, as is every
        text if the model has no languages. Other columns pass through, and empty input produces empty output.
        """
        ship_package_to_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        result_type = pa.struct(
            {"lang": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
        )

        @F.arrow_udf("lang string, score double, ambiguous boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            decoded = (
                text.as_py().decode(errors="replace") if text.is_valid else None
                for text in texts
            )
            return pa.array(list(broadcast_model.value.identify(decoded)), result_type)

        return docs.withColumn(
            "language", predict_language(F.col("text").cast("string").cast("binary"))
        )
