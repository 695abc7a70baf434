"""A fastText-style toxicity classifier: a linear softmax over averaged subword embeddings (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import in_hash_sample
from modelframes.llm.frames import join_labels, stored
from modelframes.llm.subwords import (
    LONGEST,
    N_BUCKETS,
    SHORTEST,
    SubwordBags,
    word_counts,
)
from modelframes.llm.texts import list_array, make_text_udf, text_or_empty
from modelframes.llm.vectors import lengths_to_bounds, sigmoid, sums

# Averages include this many zero vectors (about 30 words' worth) so that one word cannot dominate a very short text.
LENGTH_SMOOTHING = 500
# Embeddings are trained in units of occurrences per this many subwords.
_SCALE = 1000.0
_WORD_COUNTS_SCHEMA = "words array<string>, counts array<int>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    Training uses a hash sample of about ``max_per_class`` labeled documents per class. A class is downsampled further
    while it has more than ``max_entries`` entries, counting each text's distinct words plus the subwords of the class's
    vocabulary. Every sampled subword gets an embedding, so model size is bounded only by the number of hash buckets.

    An embedding is trained at the full learning rate if its subword's absolute log odds ratio between the classes
    reaches ``decisive``. Otherwise the rate is scaled down, to a minimum factor of ``least_rate``. This keeps rare
    words from overfitting individual texts.
    """

    max_per_class: int = 25_000
    max_entries: int = 5_000_000
    dimensions: int = 4
    steps: int = 100
    learning_rate: float = 0.05
    weight_decay: float = 0.1
    decisive: float = 8.0
    least_rate: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``embeddings[i]`` belongs to ``buckets[i]``; ``weights`` and ``bias`` have a column per class."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def scores(self) -> Callable[[Sequence[str]], np.ndarray]:
        """Return a scoring function. Averaging commutes with the linear layer, so tasks need one value per bucket."""
        log_odds_by_bucket = np.zeros(N_BUCKETS, np.float32)
        log_odds_by_bucket[self.buckets] = np.diff(
            self.embeddings @ self.weights
        ).ravel()
        return partial(_score_texts, log_odds_by_bucket, np.diff(self.bias))

    def transform(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add each text's toxicity probability without a shuffle. Null and empty texts are scored by the bias alone.

        Texts of any length are scored in full. Empty input returns no rows, and an existing ``score_col`` is replaced.
        """
        return docs.withColumn(
            score_col, make_text_udf(self.scores, "double")(text_or_empty(text_col))
        )


def _score_texts(
    log_odds_by_bucket: np.ndarray, offset: np.ndarray, texts: Sequence[str]
) -> np.ndarray:
    bags = SubwordBags.of(texts)
    return sigmoid(
        bags.totals(log_odds_by_bucket) / (bags.sizes() + LENGTH_SMOOTHING) + offset
    )


class TrainingExamples(NamedTuple):
    """Labeled subword bags, factored into two sparse matrices so that each word's subwords are stored and summed once.

    Text ``i`` has the ``words`` from ``text_bounds[i]`` up to ``text_bounds[i + 1]``, and ``shares`` holds their
    weights in the text's average. Word ``j`` has the ``subwords`` within its ``word_bounds``, which index ``buckets``.
    """

    labels: np.ndarray
    text_bounds: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    word_bounds: np.ndarray
    subwords: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table, vocabulary: pa.Table) -> TrainingExamples:
        """Build examples from ``(label, words, counts)`` per text and ``(word, buckets)`` per word."""

        def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
            return pc.list_flatten(lists).to_numpy(), lengths_to_bounds(
                pc.list_value_length(lists).to_numpy()
            )

        (counts, text_bounds), (bucket_ids, word_bounds) = flatten_lists(
            texts["counts"]
        ), flatten_lists(vocabulary["buckets"])
        word_ids = (
            pc.index_in(pc.list_flatten(texts["words"]), vocabulary["word"])
            .to_numpy()
            .astype(np.intp)
        )
        n_subwords = sums(np.diff(word_bounds)[word_ids] * counts, text_bounds)
        word_weights = counts / np.repeat(
            n_subwords + LENGTH_SMOOTHING, np.diff(text_bounds)
        )
        is_used = np.bincount(bucket_ids, minlength=N_BUCKETS) > 0
        subwords = (np.cumsum(is_used) - 1)[bucket_ids]
        buckets = np.flatnonzero(is_used)
        return cls(
            texts["label"].to_numpy(),
            text_bounds,
            word_ids,
            word_weights,
            word_bounds,
            subwords,
            buckets,
        )

    def averages(self, subword_values: np.ndarray) -> np.ndarray:
        """Return the length-smoothed average of ``subword_values`` for each text."""
        return sums(
            sums(subword_values[self.subwords], self.word_bounds)[self.words]
            * self.shares,
            self.text_bounds,
        )

    def totals(
        self, text_values: np.ndarray, weights: np.ndarray | float
    ) -> np.ndarray:
        """Sum ``text_values`` by subword, applying ``weights`` to the corresponding entries of ``words``."""
        weighted_values = np.repeat(text_values, np.diff(self.text_bounds)) * weights
        word_totals = np.bincount(
            self.words, weighted_values, len(self.word_bounds) - 1
        )
        return np.bincount(
            self.subwords,
            np.repeat(word_totals, np.diff(self.word_bounds)),
            len(self.buckets),
        )

    def gradients(
        self, embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the summed cross-entropy with respect to the embeddings, weights and bias.

        A two-class softmax depends only on the difference between the logits.
        """
        class_signs = np.array([-1, 1], embeddings.dtype)
        weight_diff = weights @ class_signs
        errors = (
            sigmoid(
                self.averages(np.einsum("ij,j", embeddings, weight_diff))
                + bias @ class_signs
            )
            - self.labels
        )
        subword_grads = self.totals(errors, self.shares).astype(embeddings.dtype)
        weight_grads = np.outer(
            np.einsum("i,ij", subword_grads, embeddings), class_signs
        )
        return [
            np.outer(weight_diff, subword_grads).T,
            weight_grads,
            errors.sum() * class_signs,
        ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer on whole documents labeled 0 (non-toxic) or 1 (toxic).

    Words are represented by their character n-grams, so an unseen misspelling still shares most of its vectors with
    the usual spelling. Word counting and n-gram extraction run in Spark. Only a sample of bounded total size is
    collected to the driver for gradient descent.

    If either class has no documents, training is skipped and every score is the smoothed fraction of toxic documents.
    With no labels at all, every score is 0.5.
    """
    labeled_df = join_labels(docs, labels, label_col, id_col, text_col)
    class_counts = np.array(
        labeled_df.agg(
            *[F.count_if(F.col("label") == label) for label in (0, 1)]
        ).first()
    )
    examples = _sample_examples(
        labeled_df,
        np.minimum(training.max_per_class / np.maximum(class_counts, 1), 1),
        training,
    )
    embeddings, weights, bias = _train_with_adam(examples, training)
    # Correct the bias for the shift in class priors caused by sampling.
    bias += np.log((class_counts + 1) / (np.bincount(examples.labels, minlength=2) + 1))
    return ToxicityModel(examples.buckets, embeddings, weights, bias)


def _sample_examples(
    labeled_df: DataFrame, fractions: np.ndarray, training: TrainingConfig
) -> TrainingExamples:
    """Sample the two classes at the given ``fractions``, downsampling any class that exceeds ``max_entries``."""

    def sample_by_class(df: DataFrame, class_fractions: np.ndarray) -> DataFrame:
        return df.where(
            in_hash_sample(
                F.col("draw"), F.get(F.lit(class_fractions.tolist()), "label")
            )
        )

    def compute_subword_buckets(words: list[str]) -> pa.Array:
        buckets, bounds = SubwordBags.of(words).flattened()
        return list_array(buckets.astype(np.int32), bounds)

    texts_df = sample_by_class(
        labeled_df.withColumn("draw", F.xxhash64("id", "text", F.lit(training.seed))),
        fractions,
    )
    bags_df = texts_df.select(
        "draw",
        "label",
        make_text_udf(word_counts, _WORD_COUNTS_SCHEMA)("text").alias("bag"),
    )
    # Deduplicate first: duplicate rows have the same sampling hash, so sampling cannot limit their number.
    bags_df = stored(
        bags_df.dropDuplicates(["draw"]).select("draw", "label", "bag.*"),
        "toxicity-sample",
    )
    while (
        size_ratio := _count_entries_by_class(sample_by_class(bags_df, fractions))
        / training.max_entries
    ).max() > 1:
        fractions = fractions / np.where(size_ratio > 1, 1.2 * size_ratio, 1)

    sample_df = sample_by_class(bags_df, fractions)
    words_df = sample_df.select(F.explode("words").alias("word")).distinct()
    vocabulary_df = words_df.select(
        F.xxhash64("word"), make_text_udf(compute_subword_buckets, "array<int>")("word")
    )
    texts_df = sample_df.withColumn(
        "words", F.transform("words", lambda word: F.xxhash64(word))
    )
    return TrainingExamples.of(
        texts_df.toArrow().sort_by("draw"),
        vocabulary_df.toDF("word", "buckets").toArrow().sort_by("word"),
    )


def _count_entries_by_class(bags_df: DataFrame) -> np.ndarray:
    word_counts_df = (
        bags_df.select("label", F.explode("words").alias("word"))
        .groupBy("label", "word")
        .count()
    )
    n_entries = F.col("count") + (LONGEST - SHORTEST + 1) * F.length("word").cast(
        "bigint"
    )
    entries_by_label = dict(
        word_counts_df.groupBy("label").agg(F.sum(n_entries)).collect()
    )
    return np.array([entries_by_label.get(label, 0) for label in (0, 1)])


def _compute_learning_rates(
    examples: TrainingExamples, training: TrainingConfig
) -> np.ndarray:
    """Return each embedding's learning rate multiplier, based on its subword's smoothed log odds ratio of toxicity."""
    base_rate = (examples.labels.sum() + 1) / (len(examples.labels) + 2)
    clean_counts, toxic_counts = (
        examples.totals(examples.labels == label, 1.0) for label in (0, 1)
    )
    log_odds_ratios = np.log(
        (toxic_counts + 2 * base_rate)
        / base_rate
        * (1 - base_rate)
        / (clean_counts + 2 * (1 - base_rate))
    )
    return np.clip(
        np.square(log_odds_ratios / training.decisive), training.least_rate, 1
    )


def _train_with_adam(
    examples: TrainingExamples, training: TrainingConfig
) -> list[np.ndarray]:
    """Minimize the cross-entropy with Adam and return the fitted embeddings, weights and bias."""
    rng = np.random.default_rng(training.seed)
    class_counts = np.bincount(examples.labels, minlength=2)
    scale = (
        _SCALE * _compute_learning_rates(examples, training) * class_counts.all()
    ).astype(np.float32)[:, None]
    unscaled_embeddings = (
        0.01 * rng.standard_normal((training.dimensions, len(scale)), np.float32).T
    )
    weights = 0.3 * rng.standard_normal((training.dimensions, 2), np.float32)
    bias = np.log(class_counts + 1.0)
    parameters = unscaled_embeddings, weights, bias
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )

    for step in range(1, training.steps + 1 if class_counts.all() else 0):
        gradients = examples.gradients(scale * unscaled_embeddings, weights, bias)
        gradients[0] *= scale
        gradients[0] += training.weight_decay * unscaled_embeddings
        gradients[1] += training.weight_decay * weights
        step_size = (
            training.learning_rate
            * (1 - (step - 1) / training.steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return [
        np.ascontiguousarray(param, np.float64)
        for param in (scale * unscaled_embeddings, weights, bias)
    ]
