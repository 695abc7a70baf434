"""Column expressions for inference with stored linear scorers.

A scorer holds an intercept and one weight per feature for each class. It is an ordinary column, so a single scan can
score each row with a different model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelframes.functions.columns import let, invert_order, total

SCORER_TYPE = (
    "array<struct<class_label bigint, intercept double, weights array<double>>>"
)

# Scores are scaled down to prevent overflow on extreme inputs. Scaling by a power of two loses no precision.
_SCORE_SCALE = 2.0**64


def linear_prediction(
    scorer: Column, features: Sequence[Column], tolerance: float = 0.0
) -> Column:
    """Return the lowest class label scoring within ``tolerance`` of the maximum. Features must not be null."""

    def break_near_ties(entries: Column) -> Column:
        min_score = F.array_max(entries["score"]) - tolerance / _SCORE_SCALE
        return F.array_max(
            F.filter(entries, lambda entry: entry["score"] >= min_score)["tie"]
        )

    class_scores = F.transform(
        scorer,
        lambda entry: F.struct(
            _linear_score(entry, features).alias("score"),
            invert_order(entry["class_label"]).alias("tie"),
        ),
    )
    return invert_order(
        let(class_scores, break_near_ties)
        if tolerance
        else F.array_max(class_scores)["tie"]
    )


def linear_probabilities(scorer: Column, features: Sequence[Column]) -> Column:
    """Return the class probabilities in the order of the scorer's entries."""
    return softmax(
        F.transform(scorer, lambda entry: _linear_score(entry, features)),
        unit=_SCORE_SCALE,
    )


def softmax(scores: Column, unit: float = 1.0) -> Column:
    """Convert an array of logits to probabilities, subtracting the maximum for numerical stability."""
    return normalize_weights(
        let(
            scores,
            lambda logits: F.transform(
                logits, lambda score: F.exp((score - F.array_max(logits)) * unit)
            ),
        )
    )


def normalize_weights(weights: Column) -> Column:
    """Divide each element of an array by the array's sum."""

    def divide_by_sum(values: Column) -> Column:
        weight_sum = F.aggregate(values, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            weight_sum,
            lambda divisor: F.transform(
                values, lambda weight: F.try_divide(weight, divisor)
            ),
        )

    return let(weights, divide_by_sum)


def _linear_score(entry: Column, features: Sequence[Column]) -> Column:
    weights = entry["weights"]
    dot_product = total(
        weights[position] / _SCORE_SCALE * value
        for position, value in enumerate(features)
    )
    return entry["intercept"] / _SCORE_SCALE + dot_product
