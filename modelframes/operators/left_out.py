"""Compute the training scores of every leave-one-out fold incrementally, without rescoring all rows per fold.

A fold's model is so close to the model fitted on the full dataset that only a few predictions differ. Its counts are
therefore the full model's baseline counts, minus the held-out row, plus the deltas from the changed predictions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import ratio_or_zero, round_for_comparison
from modelframes.operators.evaluation import MACRO_SCORES
from modelframes.roles import collect_per_class
from modelframes.session import create_local_df

_COUNT_COLUMNS = ("support", "n_predicted", "n_right")


class LeaveOneOutEffects(NamedTuple):
    """The effect on predictions of holding out each row. ``fitted`` is the prediction of the full-dataset model.

    ``rows`` is materialized and has ``id``, ``actual``, ``fitted``, and the ``prediction`` of the fold that holds the
    row out. ``changes`` has the same columns plus ``n``, the number of training rows whose predicted class changes
    from ``fitted`` to ``prediction`` in the fold that holds out ``id``.
    """

    rows: DataFrame
    changes: DataFrame

    def scores(self) -> DataFrame:
        """Return ``id``, ``metric_name``, ``train_score`` and ``test_score`` for each fold and metric.

        Each fold has a single test row, so every test score is 1 or 0.
        """
        baseline = _count_per_class(self.rows, [], fitted=F.lit(1))
        baseline = create_local_df(
            baseline.sparkSession,
            [row.asDict() for row in collect_per_class(baseline)],
            baseline.schema,
        )
        base_terms = _score_terms(*map(F.col, _COUNT_COLUMNS))
        totals = baseline.agg(
            *[F.sum(term).alias(name) for name, term in base_terms.items()]
        ).first()

        held_out = self.rows.select(
            "id",
            "actual",
            "fitted",
            "prediction",
            F.lit(-1).alias("gone"),
            F.lit(0).alias("come"),
        )
        changed = self.changes.select(
            "id", "actual", "fitted", "prediction", -F.col("n"), "n"
        )
        deltas = _count_per_class(
            held_out.union(changed),
            ["id"],
            fitted=F.col("gone"),
            prediction=F.col("come"),
        )
        deltas = deltas.withColumnsRenamed(
            {name: f"{name}_shift" for name in _COUNT_COLUMNS}
        )
        fold_terms = _score_terms(
            *[F.col(name) + F.col(f"{name}_shift") for name in _COUNT_COLUMNS]
        )
        sums = {
            name: F.sum(fold_terms[name] - base_terms[name]) + totals[name]
            for name in base_terms
        }

        metrics = {"accuracy": sums["n_right"] / sums["support"]}
        metrics |= {name: sums[name] / sums["occurs"] for name in MACRO_SCORES}
        per_fold = deltas.join(F.broadcast(baseline), "class_label").groupBy("id")
        train_scores = per_fold.agg(
            *[
                round_for_comparison(metric).alias(name)
                for name, metric in metrics.items()
            ]
        )
        test_score = (
            F.col("prediction")
            .eqNullSafe(F.col("actual"))
            .cast("double")
            .alias("test_score")
        )
        fold_scores = train_scores.join(self.rows.select("id", test_score), "id")
        return fold_scores.unpivot(
            ["id", "test_score"], list(metrics), "metric_name", "train_score"
        )


def _count_per_class(df: DataFrame, by: list[str], **weights: Column) -> DataFrame:
    """Compute weighted counts per class; ``weights`` maps each prediction column to the row weight to use for it."""
    entries = []
    for pred_col, n in weights.items():
        n_correct = F.when(F.col(pred_col) == F.col("actual"), n).otherwise(0)
        for fields in (
            (F.col("actual"), n, 0 * n, n_correct),
            (F.col(pred_col), 0 * n, n, 0 * n),
        ):
            named_fields = zip(fields, ("class_label", *_COUNT_COLUMNS))
            entries.append(
                F.struct(
                    *[value.cast("bigint").alias(name) for value, name in named_fields]
                )
            )
    agg_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return (
        df.select(*by, F.inline(F.array(*entries)))
        .groupBy(*by, "class_label")
        .agg(*agg_exprs)
    )


def _score_terms(
    support: Column, n_predicted: Column, n_correct: Column
) -> dict[str, Column]:
    """Return one class's contribution to the sums from which the scores are computed."""
    ratios = (
        (n_correct, n_predicted),
        (n_correct, support),
        (2 * n_correct, support + n_predicted),
    )
    scores = {name: ratio_or_zero(*ratio) for name, ratio in zip(MACRO_SCORES, ratios)}
    return {
        "support": support,
        "n_right": n_correct,
        "occurs": (support + n_predicted > 0).cast("int"),
        **scores,
    }
