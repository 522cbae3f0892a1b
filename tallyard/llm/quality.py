"""Classify text quality by which of two Zstandard dictionaries compresses the text better.

One dictionary is trained on good texts and one on bad. The difference between a text's two
compressed sizes, normalized for length, is converted to a probability by logistic calibration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from tallyard.llm.training import Sample, draw_sample, sigmoid
from tallyard.llm.workers import make_text_udf

DICTIONARY_BYTES = 1 << 19
LEVEL = 5
CALIBRATION_FOLDS = 4
PADDING_BYTES = 100

_RIDGE = 0.1


@dataclass(frozen=True)
class Dictionaries:
    """Compression dictionaries for the two classes."""

    good: bytes
    bad: bytes

    @classmethod
    def build(cls, texts: Sequence[str], labels: np.ndarray) -> Dictionaries:
        by_class = [], []
        for text, label in zip(texts, labels, strict=True):
            by_class[label].append(text.encode())
        return cls(
            good=_train_dictionary(by_class[1]), bad=_train_dictionary(by_class[0])
        )

    def savings(self, texts: Sequence[str]) -> np.ndarray:
        """Return the bytes saved per text by using the good dictionary instead of the bad one."""
        encoded = [text.encode() for text in texts]
        return _compressed_sizes(encoded, self.bad) - _compressed_sizes(
            encoded, self.good
        )


@dataclass(frozen=True)
class QualityModel:
    """The trained dictionaries, mean saving per byte, and calibration coefficients."""

    dictionaries: Dictionaries
    usual_saving: float
    slope: float
    intercept: float

    @classmethod
    def from_sample(cls, sample: Sample) -> QualityModel:
        """Fit the model, calibrating out of fold as dictionaries overfit their training texts."""
        texts = np.array(sample.texts, object)
        sizes = _byte_lengths(sample.texts)
        # Assign folds by size so that duplicates stay in the same fold.
        folds = sizes % CALIBRATION_FOLDS
        savings = np.zeros(len(texts))
        for fold in np.unique(folds):
            fold_dicts = Dictionaries.build(
                texts[folds != fold], sample.labels[folds != fold]
            )
            savings[folds == fold] = fold_dicts.savings(texts[folds == fold])
        mean_saving = sample.weights @ savings / max(sample.weights @ sizes, 1)
        calibration = _calibrate(
            _normalize_savings(savings, sizes, mean_saving), sample
        )
        return cls(Dictionaries.build(texts, sample.labels), mean_saving, *calibration)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        normalized = _normalize_savings(
            self.dictionaries.savings(texts), _byte_lengths(texts), self.usual_saving
        )
        return sigmoid(self.slope * normalized + self.intercept)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2000,
    bytes_per_class: int = 6_000_000,
) -> QualityModel:
    """Fit on a bounded sample (see :func:`draw_sample`) of ``labels``, where 1 means good.

    If there are no labels, every score is 0.5.
    """
    return QualityModel.from_sample(
        draw_sample(docs, labels, rows_per_class, bytes_per_class)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is good, for every row.

    A null or empty text has no signal and scores like an average text. Long texts are compressed in
    full, and identical texts get the same score. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    score_udf = make_text_udf(docs.sparkSession, model.scores, "double")
    return docs.select("doc_id", score_udf("text").alias("score"))


def _byte_lengths(texts: Sequence[str]) -> np.ndarray:
    return np.array([len(text.encode()) for text in texts], int)


def _normalize_savings(
    savings: np.ndarray, sizes: np.ndarray, mean_saving: float
) -> np.ndarray:
    """Return savings as a percentage of text size, arcsinh-transformed to dampen outliers.

    Short texts are noisy, so each ratio is smoothed with ``PADDING_BYTES`` at the mean saving.
    """
    return np.arcsinh(
        100 * (savings + mean_saving * PADDING_BYTES) / (sizes + PADDING_BYTES)
    )


def _train_dictionary(texts: list[bytes]) -> bytes:
    distinct = list(dict.fromkeys(filter(None, texts)))
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, distinct, k=200, d=6, split_point=1.0, level=LEVEL
        )
    except zstandard.ZstdError:
        # Too few samples to train on; fall back to using the raw texts as the dictionary.
        return b"\n".join(distinct)[-DICTIONARY_BYTES:]
    return dictionary.as_bytes()


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )
    return np.array([len(compressor.compress(text)) for text in texts], float)


def _calibrate(savings: np.ndarray, sample: Sample) -> np.ndarray:
    """Fit a weighted logistic regression with a small L2 penalty, using damped Newton steps."""
    features = np.column_stack([savings, np.ones(len(savings))])
    ridge = _RIDGE * np.eye(features.shape[1])
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample.weights * (probs - sample.labels))
            + ridge @ coefficients
        )
        hessian = (features.T * sample.weights * probs * (1 - probs)) @ features + ridge
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return coefficients
