"""Document- and sentence-level toxicity detection, trained on document labels only.

This is multiple-instance learning. A logistic model over words and their stems scores each
sentence, and a document is toxic unless all its sentences are clean: the noisy-or
``1 - prod(1 - p)``. Fitting this to the labels lets the model infer which sentences are toxic.

A sentence with no toxic features scores exactly 0. Toxicity that no feature explains is modelled
as one small *leak* term per document, so length alone never makes a text toxic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from tallyard.llm.arrays import change_mask, lookup_sorted
from tallyard.llm.training import Sample, draw_sample, sigmoid
from tallyard.llm.words import Words, split_words
from tallyard.llm.workers import BLOCK_BYTES, batch_by_size, make_text_udf

STEM_LENGTHS = (4, 5, 6, 7)
MAX_FEATURES = 2000
OFFENDING_SCORE = 0.5

# A feature with this log-likelihood ratio has an L1 penalty of 1.
_UNIT_SURPRISAL = 2.0
_L2 = 0.005
_STEPS, _LEARNING_RATE = 400, 0.15
# Fixed intercept: a sentence's log-odds before its feature weights are added.
_BIAS = -9.0

_PREDICTION_SCHEMA = (
    "struct<score:double, sentences:array<struct<start:int, end:int, score:double>>>"
)


class _SentenceFeatures(NamedTuple):
    """The text index of each sentence, and the sentence and feature index of each occurrence."""

    text_of: np.ndarray
    sentences: np.ndarray
    features: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return _BIAS + np.bincount(
            self.sentences, weights[self.features], len(self.text_of)
        )

    def evidence(self, logits: np.ndarray, leak: float, n_texts: int) -> np.ndarray:
        """Return each text's negative log probability of being clean, including the leak term."""
        has_words = np.bincount(self.text_of, minlength=n_texts) > 0
        return np.bincount(
            self.text_of, _clean_neg_log_prob(logits), n_texts
        ) + has_words * _softplus(leak)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the log-odds of the leak.

    Weights are non-negative, so no word can lower a toxicity score.
    """

    features: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def from_sample(cls, sample: Sample) -> ToxicityModel:
        """Fit a model, penalising less discriminative features more to avoid overfitting."""
        features, llr = _select_toxic_features(sample)
        l1_penalties = (_UNIT_SURPRISAL / llr) ** 2
        weights, leak = _maximise_likelihood(
            _extract_sample_features(sample, features), sample, l1_penalties
        )
        return cls(features[weights > 0], weights[weights > 0], leak)

    def judge(self, texts: Sequence[str]) -> list[tuple]:
        """Return each text's score and the (start, end, score) of its toxic sentences."""
        words = split_words(texts, STEM_LENGTHS)
        bags = _extract_features(words, self.features)
        logits = bags.logits(self.weights)
        scores = -np.expm1(-_clean_neg_log_prob(logits))
        bounds = np.append(np.flatnonzero(words.opens_sentence), len(words.starts))
        toxic_spans = [[] for _ in texts]
        for i in np.flatnonzero(scores >= OFFENDING_SCORE):
            span = words.starts[bounds[i]], words.ends[bounds[i + 1] - 1], scores[i]
            toxic_spans[bags.text_of[i]].append(span)
        evidence = bags.evidence(logits, self.leak, len(texts))
        return list(zip(-np.expm1(-evidence), toxic_spans, strict=True))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    class_rows: int = 3000,
    class_bytes: int = 10_000_000,
) -> ToxicityModel:
    """Fit on a bounded sample (see :func:`draw_sample`) of ``labels``, in which 1 means toxic.

    If there are no toxic examples, the model classifies every text as clean.
    """
    return ToxicityModel.from_sample(draw_sample(docs, labels, class_rows, class_bytes))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and the toxic ``sentences`` (start, end, score) for every row.

    Offsets are in code points and ends are exclusive. Null texts and texts with no words score 0.
    Long texts aren't truncated, and identical texts get the same score. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _predict_toxicity(docs, model).alias("is")).select(
        "doc_id", "is.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the full rows that score below ``threshold``. Requires no shuffle."""
    return docs.filter(_predict_toxicity(docs, model)["score"] < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.judge, _PREDICTION_SCHEMA)("text")


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, logits)


def _clean_neg_log_prob(logits: np.ndarray) -> np.ndarray:
    """Return each sentence's negative log probability of being clean."""
    return _softplus(logits) - _softplus(_BIAS)


def _feature_hashes_by_kind(words: Words) -> list[np.ndarray]:
    """Return word and stem hashes, tagged by kind so short words don't collide with their stems."""
    return [
        hashes ^ (kind << 56)
        for kind, hashes in enumerate([words.hashes, *words.stems])
    ]


def _extract_features(words: Words, features: np.ndarray) -> _SentenceFeatures:
    sentence_ids = np.cumsum(words.opens_sentence) - 1
    matches = zip(
        *(lookup_sorted(features, hashes) for hashes in _feature_hashes_by_kind(words)),
        strict=True,
    )
    positions, feature_ids = map(np.concatenate, matches)
    return _SentenceFeatures(
        words.owners[words.opens_sentence], sentence_ids[positions], feature_ids
    )


def _extract_sample_features(sample: Sample, features: np.ndarray) -> _SentenceFeatures:
    parts = [_extract_features(split_words([]), features)]
    n_texts = 0
    n_sentences = 0
    for batch in batch_by_size(sample.texts, len, BLOCK_BYTES):
        bags = _extract_features(split_words(batch, STEM_LENGTHS), features)
        parts.append(
            _SentenceFeatures(
                bags.text_of + n_texts, bags.sentences + n_sentences, bags.features
            )
        )
        n_texts = n_texts + len(batch)
        n_sentences = n_sentences + len(bags.text_of)
    return _SentenceFeatures(*map(np.concatenate, zip(*parts, strict=True)))


def _select_toxic_features(sample: Sample) -> tuple[np.ndarray, np.ndarray]:
    """Select the features most overrepresented in toxic texts.

    Return their sorted hashes and log-likelihood ratios. Only these can get a positive weight.
    """
    clean_texts, toxic_texts = (
        list(
            {
                text
                for text, y in zip(sample.texts, sample.labels, strict=True)
                if y == label
            }
        )
        for label in (0, 1)
    )
    features, toxic_freq = _feature_counts(toxic_texts)
    clean_features, clean_counts = _feature_counts(clean_texts)
    clean_freq = np.zeros(len(features))
    matched, positions = lookup_sorted(clean_features, features)
    clean_freq[matched] = clean_counts[positions]

    odds = (toxic_freq.sum() + 1) / (clean_counts.sum() + 1)
    candidates = np.flatnonzero(
        (toxic_freq >= 2) & (toxic_freq > 3 * odds * (clean_freq + 0.5))
    )
    observed = np.array([toxic_freq[candidates], clean_freq[candidates]])
    expected = np.outer([odds, 1], observed.sum(0)) / (odds + 1)
    llr = (observed * np.log(np.maximum(observed, 1) / expected)).sum(0)
    top_indices = np.sort(np.argsort(-llr, kind="stable")[:MAX_FEATURES])
    return features[candidates[top_indices]], llr[top_indices]


def _feature_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature hashes and their counts, counting each word once per text."""
    by_kind = [[np.zeros(0, np.int64)] for _ in range(1 + len(STEM_LENGTHS))]
    for batch in batch_by_size(texts, len, BLOCK_BYTES):
        words = split_words(batch, STEM_LENGTHS)
        order = np.argsort(words.hashes, kind="stable")
        distinct = order[
            change_mask(words.hashes[order]) | change_mask(words.owners[order])
        ]
        for parts, hashes in zip(by_kind, _feature_hashes_by_kind(words), strict=True):
            parts.append(hashes[distinct])
    # Count one kind at a time to limit peak memory, because counting makes two copies.
    kind_counts = (
        np.unique(np.concatenate(parts), return_counts=True) for parts in by_kind
    )
    features, counts = map(np.concatenate, zip(*kind_counts, strict=True))
    order = np.argsort(features)
    return features[order], counts[order]


def _maximise_likelihood(
    bags: _SentenceFeatures, sample: Sample, l1_penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the noisy-or log loss with projected Adam and an elastic-net weight penalty."""
    n_features = len(l1_penalties)
    if not sample.labels.any():
        return np.zeros(n_features), -np.inf
    params = np.append(np.zeros(n_features), _BIAS)
    moment1 = np.zeros(n_features + 1)
    moment2 = np.zeros(n_features + 1)
    for step in range(1, _STEPS + 1):
        weights, leak = params[:-1], params[-1]
        logits = bags.logits(weights)
        evidence = np.clip(bags.evidence(logits, leak, len(sample.texts)), 1e-12, 50)
        text_grad = sample.weights * np.where(sample.labels, -1 / np.expm1(evidence), 1)
        sentence_grad = text_grad[bags.text_of] * sigmoid(logits)
        weight_grad = np.bincount(
            bags.features, sentence_grad[bags.sentences], n_features
        )
        gradient = np.append(
            weight_grad + l1_penalties + _L2 * weights, text_grad.sum() * sigmoid(leak)
        )

        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        direction = (moment1 / (1 - 0.9**step)) / (
            np.sqrt(moment2 / (1 - 0.95**step)) + 1e-9
        )
        params -= _LEARNING_RATE * (1 - step / (_STEPS + 1)) * direction
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])
