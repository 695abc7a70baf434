"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) of document statistics."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.llm.frames import join_labels
from modelframes.llm.texts import Words, slice_by_bytes, make_text_udf, text_or_empty
from modelframes.llm.vectors import (
    lengths_to_bounds,
    segment_ids,
    run_bounds,
    sigmoid,
    sums,
    window_hashes,
)

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "repeated_words",
    "top_word",
    "repeated_triples",
)
_OTHER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
# Punctuation common in ordinary prose. All other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—。、，"
# Pseudo-count added to the word count in ratio denominators, so that short texts do not get extreme values.
_SMOOTHING_WORDS = 20
_PRIOR_WORD_LENGTH = 5
# Keeps the covariance matrix positive definite when a statistic has zero variance.
_MIN_VARIANCE = 1e-6


def compute_document_statistics(texts: Sequence[str]) -> np.ndarray:
    """Compute the ``STATISTICS`` of each text.

    Sizes are log-transformed and ratios arcsine-square-root-transformed, so that both are approximately normal.
    """
    words = Words.of(texts)
    n_words = np.diff(words.bounds)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    smoothed_n_words = n_words + _SMOOTHING_WORDS
    char_counts = _count_character_classes(texts)
    smoothed_n_chars = char_counts.sum(axis=1) + _SMOOTHING_WORDS * (
        _PRIOR_WORD_LENGTH + 1
    )

    text_ids = segment_ids(words.bounds)
    trigram_starts = words.window_starts(3)
    repeated_words, top_word = _count_repetitions(hashes, text_ids, len(texts))
    repeated_triples, _ = _count_repetitions(
        window_hashes(hashes, 3)[trigram_starts], text_ids[trigram_starts], len(texts)
    )
    short_words = sums(lengths <= 3, words.bounds, np.int64)
    word_counts = np.column_stack(
        [short_words, repeated_words, top_word, repeated_triples]
    )

    word_length = (
        sums(lengths, words.bounds) + _SMOOTHING_WORDS * _PRIOR_WORD_LENGTH
    ) / smoothed_n_words
    ratios = np.hstack(
        [
            char_counts[:, _CAPITAL:] / smoothed_n_chars[:, None],
            word_counts / smoothed_n_words[:, None],
        ]
    )
    return np.column_stack(
        [np.log(smoothed_n_words), np.log(word_length), np.arcsin(np.sqrt(ratios))]
    )


class Gaussian(NamedTuple):
    """A class-conditional Gaussian.

    ``whitening`` is the inverse of the Cholesky factor of the covariance matrix, precomputed during fitting.
    """

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by all classes."""
        # Unlike matmul, einsum gives the same floating-point result regardless of a row's position in the batch.
        squared_distance = np.square(
            np.einsum("ij,kj->ik", statistics - self.mean, self.whitening)
        ).sum(axis=1)
        return (
            self.log_prior
            + np.log(np.diag(self.whitening)).sum()
            - squared_distance / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def log_odds(self, texts: Sequence[str]) -> np.ndarray:
        statistics = compute_document_statistics(texts)
        return self.good.log_density(statistics) - self.poor.log_density(statistics)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        return sigmoid(self.log_odds(texts))

    def transform(
        self,
        docs: DataFrame,
        text_col: str = "text",
        score_col: str = "score",
        log_odds_col: str | None = None,
    ) -> DataFrame:
        """Add the probability that each document is good quality, without a shuffle. Null text is treated as empty.

        Confident predictions saturate at 0 or 1. To rank them, set ``log_odds_col`` to also add the log odds.
        Texts of any length are scored in full, empty input returns no rows, and existing columns with the output
        names are overwritten.
        """
        if log_odds_col is None:
            return docs.withColumn(
                score_col, make_text_udf(self.scores, "double")(text_or_empty(text_col))
            )
        log_odds_df = docs.withColumn(
            log_odds_col,
            make_text_udf(self.log_odds, "double")(text_or_empty(text_col)),
        )
        return log_odds_df.withColumn(score_col, 1 / (1 + F.exp(-column(log_odds_col))))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.25,
    shrinkage: float = 0.03,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit one Gaussian per class to the statistics of the documents labeled 0 (poor) and 1 (good).

    Each class covariance is blended with the pooled covariance using weight ``pooling``, then shrunk towards the
    diagonal of the overall variances using weight ``shrinkage``. All labeled documents are used: moments are
    aggregated per partition, and only their totals are collected to the driver.

    A class with no documents falls back to the other's mean and covariance, so every score equals the smoothed
    fraction of good documents. With no labels at all, every score is 0.5.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("Pooling and shrinkage are shares between 0 and 1.")
    shape = 2, len(STATISTICS) + 1, len(STATISTICS) + 1

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moment_sums = np.zeros(shape)
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            features = np.column_stack(
                [
                    np.ones(len(rows)),
                    compute_document_statistics(rows["text"].to_pylist()),
                ]
            )
            for label in (0, 1):
                class_features = features[rows["label"].to_numpy() == label]
                moment_sums[label] += class_features.T @ class_features
        yield pa.record_batch(
            {"cell": np.arange(moment_sums.size), "value": moment_sums.ravel()}
        )

    labeled_df = join_labels(docs, labels, label_col, id_col, text_col)
    moments_df = (
        labeled_df.mapInArrow(compute_partial_moments, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros(shape)
    for cell, value in moments_df.collect():
        moments.flat[cell] = value
    return QualityModel(*_fit_gaussians(moments, pooling, shrinkage))


def _fit_gaussians(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> Iterator[Gaussian]:
    """Yield a regularised Gaussian for each class.

    ``moments`` holds the per-class sums of outer products of the statistics vectors, each prefixed with a constant 1.
    """

    def compute_mean_and_covariance(
        moment_sums: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        averaged = moment_sums / max(moment_sums[0, 0], 1)
        return averaged[0, 1:], averaged[1:, 1:] - np.outer(
            averaged[0, 1:], averaged[0, 1:]
        )

    counts = moments[:, 0, 0]
    total_sums = moments.sum(axis=0)
    priors = (counts + 1) / (counts.sum() + 2)
    class_params = [
        compute_mean_and_covariance(class_sums if count else total_sums)
        for class_sums, count in zip(moments, counts)
    ]
    pooled = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_params)
    )
    variances = np.diag(compute_mean_and_covariance(total_sums)[1])
    for prior, (mean, covariance) in zip(priors, class_params):
        blended = (1 - pooling) * covariance + pooling * pooled
        regularised = (1 - shrinkage) * blended + np.diag(
            shrinkage * variances + _MIN_VARIANCE
        )
        yield Gaussian(
            mean, np.linalg.inv(np.linalg.cholesky(regularised)), np.log(prior)
        )


def _count_character_classes(texts: Sequence[str]) -> np.ndarray:
    """Count the characters of each class in each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    bin_ids = (
        segment_ids(lengths_to_bounds([len(text) for text in texts])) * (_SYMBOL + 1)
        + class_lookup[code_points]
    )
    return np.bincount(bin_ids, minlength=len(texts) * (_SYMBOL + 1)).reshape(
        len(texts), _SYMBOL + 1
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lu":
        return _CAPITAL
    if category[0] in "LM" or character.isspace():
        return _OTHER
    if category[0] == "N":
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _count_repetitions(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate hashes and the repeat count of the most frequent hash."""
    keys = np.sort(text_ids << 44 | (hashes >> 20).view(np.int64))
    bounds = run_bounds(keys)
    run_text_ids = keys[bounds[:-1]] >> 44
    repeats = np.diff(bounds) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_text_ids, repeats)
    return np.bincount(run_text_ids, repeats, n_texts), max_repeats
