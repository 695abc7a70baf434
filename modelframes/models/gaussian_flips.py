"""Find training rows whose Gaussian naive Bayes prediction flips when another row is left out.

Leaving out a row changes a class score at x by at most that row's *influence* times 1 + |z|^2, where z is x
standardized for that class. A row's *slack* is the margin of its predicted class on the same scale. A prediction can
flip in a fold only if its slack is at most the fold's influence. Influence is inversely proportional to the row count,
so the number of candidate rows per fold is roughly independent of table size. Folds and rows are joined on log2 buckets
of these values, and the resulting pairs are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from modelframes.functions.arrays import VECTOR_COL, to_matrix
from modelframes.models.training_set import Moments, TrainingSet
from modelframes.operators.left_out import LeaveOneOutEffects
from modelframes.operators.relational import cogroup_in_chunks
from modelframes.session import materialize

# Log2 buckets start at this exponent. The lowest absorbs rounding error, and the highest catches all larger values.
_LOWEST_POWER, _N_LEVELS = -40, 50
_SCORES_AT_ONCE, _PIECE_ROWS = 200_000, 20_000
_EFFECT_COLUMNS = ("fitted", "prediction", "slack", "influence")

# Maps the ids, vectors and class indices of held-out rows to their folds' statistics, stacked along the first axis.
FoldModelBuilder = Callable[[np.ndarray, np.ndarray, np.ndarray], Moments]


def compute_leave_one_out_effects(
    data: TrainingSet, full_model: Moments, build_fold_models: FoldModelBuilder
) -> LeaveOneOutEffects:
    """Compute leave-one-out predictions and the training predictions that flip in each fold.

    ``full_model`` is fitted on all rows. The variances of all models must already include smoothing.
    """
    labels = np.array(data.classes)

    @F.arrow_udf(f"struct<{', '.join(f'{name} bigint' for name in _EFFECT_COLUMNS)}>")
    def compute_effects(
        ids: pa.Array, vectors: pa.Array, class_nos: pa.Array
    ) -> pa.Array:
        held_out = (ids.to_numpy(), to_matrix(vectors), class_nos.to_numpy())
        results = []
        for batch in _batch_slices(len(ids), full_model.means.size):
            fold_models = build_fold_models(*(values[batch] for values in held_out))
            matrix = held_out[1][batch]
            scores = _log_scores(full_model, matrix)
            loo_scores = _log_scores(fold_models, matrix[:, None, None])[..., 0]
            buckets = _log2_bucket(
                _prediction_slack(full_model, matrix, scores), 0
            ), _log2_bucket(_influence_bound(full_model, fold_models), np.inf)
            results.append(
                [
                    labels[scores.argmax(axis=0)],
                    labels[loo_scores.argmax(axis=1)],
                    *buckets,
                ]
            )
        return pa.StructArray.from_arrays(list(np.hstack(results)), _EFFECT_COLUMNS)

    def find_flips(folds: pa.Table, candidates: pa.Table) -> pa.Table:
        held_out = (
            folds["id"].to_numpy(),
            to_matrix(folds[VECTOR_COL]),
            folds["class_no"].to_numpy(),
        )
        actual, fitted, counts = (
            candidates[name].to_numpy() for name in ("actual", "fitted", "n")
        )
        matrix = (
            to_matrix(candidates[VECTOR_COL]) if len(candidates) else held_out[1][:0]
        )
        flips = [np.zeros((5, 0), int)]
        for batch in _batch_slices(
            len(folds), max(len(candidates) * len(labels), full_model.means.size)
        ):
            ids, vectors, class_nos = (values[batch] for values in held_out)
            predicted = labels[
                _log_scores(build_fold_models(ids, vectors, class_nos), matrix).argmax(
                    axis=1
                )
            ]
            fold_idx, row_idx = np.nonzero(predicted != fitted)
            is_held_out = (vectors[fold_idx] == matrix[row_idx]).all(axis=1) & (
                labels[class_nos[fold_idx]] == actual[row_idx]
            )
            flips.append(
                [
                    ids[fold_idx],
                    actual[row_idx],
                    fitted[row_idx],
                    predicted[fold_idx, row_idx],
                    counts[row_idx] - is_held_out,
                ]
            )
        return pa.table(
            list(np.hstack(flips)), ["id", "actual", "fitted", "prediction", "n"]
        )

    scored_df = data.rows.withColumn(
        "judged", compute_effects("id", VECTOR_COL, "class_no")
    )
    effects_df = materialize(
        scored_df.select(
            "id", VECTOR_COL, "class_no", F.col("label").alias("actual"), "judged.*"
        )
    )
    influence_buckets = F.lit(
        [bucket for (bucket,) in effects_df.select("influence").distinct().collect()]
    ).cast("array<bigint>")
    candidates_df = (
        effects_df.where(F.col("slack") <= F.array_max(influence_buckets))
        .groupBy(VECTOR_COL, "actual", "fitted", "slack")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "influence",
            F.explode(
                F.filter(influence_buckets, lambda bucket: bucket >= F.col("slack"))
            ),
        )
    )
    schema = "id bigint, actual bigint, fitted bigint, prediction bigint, n bigint"
    folds_df = effects_df.select("id", VECTOR_COL, "class_no", "influence")
    return LeaveOneOutEffects(
        effects_df,
        cogroup_in_chunks(
            folds_df,
            candidates_df,
            "influence",
            find_flips,
            schema,
            _N_LEVELS,
            _PIECE_ROWS,
        ),
    )


def _log_score_constants(model: Moments) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(model.counts) - np.log(model.variances).sum(axis=-1) / 2


def _log_scores(model: Moments, vectors: np.ndarray) -> np.ndarray:
    """Return log scores with shape (classes, rows), or (models, classes, rows) for stacked models."""
    scores = _log_score_constants(model)[..., None]
    for i in range(vectors.shape[-1]):
        scores = scores - (vectors[..., i] - model.means[..., i, None]) ** 2 / (
            2 * model.variances[..., i, None]
        )
    return scores


def _prediction_slack(
    full_model: Moments, vectors: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    scales = 1 + (
        (vectors - full_model.means[:, None]) ** 2 / full_model.variances[:, None]
    ).sum(axis=-1)
    argmax_idx = scores.argmax(axis=0), np.arange(len(vectors))
    margins = (scores[argmax_idx] - scores) / (scales[argmax_idx] + scales)
    margins[argmax_idx] = np.inf
    return margins.min(axis=0)


def _influence_bound(full_model: Moments, fold_models: Moments) -> np.ndarray:
    """Return an upper bound on each fold's influence.

    The score change has a constant, a linear and a quadratic term in z, and |z| <= (1 + |z|^2) / 2.
    """
    mean_shifts = full_model.means - fold_models.means
    constant = np.abs(
        _log_score_constants(fold_models)
        - _log_score_constants(full_model)
        - (mean_shifts**2 / fold_models.variances).sum(axis=-1) / 2
    )
    linear = np.linalg.norm(
        mean_shifts * np.sqrt(full_model.variances) / fold_models.variances, axis=-1
    )
    quadratic = (
        np.abs(full_model.variances / fold_models.variances - 1).max(axis=-1) / 2
    )
    return (np.maximum(constant, quadratic) + linear / 2).max(axis=-1)


def _log2_bucket(values: np.ndarray, nan_value: float) -> np.ndarray:
    clipped = np.nan_to_num(values, nan=nan_value).clip(
        2.0**_LOWEST_POWER, 2.0 ** (_LOWEST_POWER + _N_LEVELS - 1)
    )
    return np.ceil(np.log2(clipped)).astype(np.int64) - _LOWEST_POWER


def _batch_slices(n_rows: int, values_per_row: int) -> list[slice]:
    batch_size = max(_SCORES_AT_ONCE // values_per_row, 1)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]
