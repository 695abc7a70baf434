"""Incrementally update performance metrics and degradation verdicts as predictions and log entries arrive.

State is stored in tables in the output folder rather than in per-model streaming state, so a high-volume model's
history is distributed across tasks like any other table. A micro-batch writes only the days or models it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelframes.functions.columns import MICROS_PER_DAY, utc_midnight
from modelframes.operators import monitoring
from modelframes.operators.evaluation import attach_labels
from modelframes.operators.monitoring import DegradationRule
from modelframes.operators.relational import lookup_join
from modelframes.session import materialize, union_all
from modelframes.sources.keyed_table import KeyedTable
from modelframes.sources.output import Commit, OutputFolder
from modelframes.streaming.deliveries import StateStore, start_micro_batches

DAILY_ENTRY_KEY = ("model_name", "model_version", "window_start")
# Sample state is bucketed in ranges of about four million consecutive IDs.
_SAMPLE_BUCKET_BITS = 22


def get_daily_log_table(folder: OutputFolder) -> KeyedTable:
    """Return the table maintained by ``track_daily_metrics``, with one entry per model version and UTC day."""
    return KeyedTable(folder, "daily_log", DAILY_ENTRY_KEY)


def get_verdicts_table(folder: OutputFolder) -> KeyedTable:
    """Return the ``watch_degradation`` table of each model's latest verdict. Its changes are the new verdicts."""
    return KeyedTable(folder, "verdicts", ("model_name",))


def track_daily_metrics(
    predictions: DataFrame,
    ground_truth: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``daily_log`` table from streams of predictions and ground truth labels.

    Each micro-batch looks up the state of its samples and applies a delta to the stored confusion matrix ``cells``.
    Duplicates therefore have no effect, while late predictions, late labels and corrections update the day they belong
    to. Only the affected ID ranges and days are read, so the cost of a micro-batch does not grow with history.
    """
    folder = OutputFolder(predictions.sparkSession, output)
    cells = KeyedTable(
        folder, "cells", DAILY_ENTRY_KEY, order=("window_start", "model_name")
    )
    sample_store = StateStore(
        folder, "samples", F.col("sample_id"), _SAMPLE_BUCKET_BITS
    )

    def update_metrics(batch: DataFrame, commit: Commit) -> None:
        incoming = materialize(batch.distinct())
        state = sample_store.exchange(incoming, commit)
        if state is None:
            counts = _compute_daily_cells(incoming)
        else:
            previous = materialize(
                state.join(incoming.select("sample_id"), "sample_id", "semi").distinct()
            )
            retractions = _compute_daily_cells(previous).withColumn("n", -F.col("n"))
            counts = _compute_daily_cells(
                incoming.union(previous).distinct()
            ).unionByName(retractions)
        if commit.number > 1:
            deltas = materialize(counts)
            stored_cells = cells.read(
                before=commit, where=_matching_days_filter(deltas)
            )
            combined = deltas.unionByName(
                stored_cells.join(deltas, list(DAILY_ENTRY_KEY), "semi")
            )
            counts = (
                combined.groupBy(*DAILY_ENTRY_KEY, "actual", "prediction")
                .agg(F.sum("n").alias("n"))
                .where("n > 0")
            )
        entries = monitoring.batch_metrics(
            cells.replace(commit, counts), DAILY_ENTRY_KEY
        )
        get_daily_log_table(folder).replace(commit, entries.drop("n_failed"))

    valid_predictions = predictions.where(F.col("prediction").isNotNull()).select(
        "sample_id", "arm", "model_name", "model_version", "scored_at", "prediction"
    )
    return start_micro_batches(
        union_all([valid_predictions, ground_truth]), folder, update_metrics, interval
    )


def watch_degradation(
    entries: DataFrame,
    output: str,
    rule: DegradationRule = DegradationRule(),
    days: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Re-evaluate each model with new log entries, over the ``days`` ending at its latest entry, ``as_of``.

    Each micro-batch commits the updated models' ``verdicts`` and their ``look_back``: the entries still inside the
    window. A model's ``as_of`` never decreases, so expired entries are never needed again.
    """
    folder = OutputFolder(entries.sparkSession, output)
    look_back = KeyedTable(folder, "look_back", ("model_name",))

    def update_verdicts(batch: DataFrame, commit: Commit) -> None:
        all_entries = batch
        history = look_back.read(before=commit)
        if history is not None:
            affected_history = lookup_join(
                history, batch.select("model_name").distinct(), "model_name", "semi"
            )
            all_entries = batch.unionByName(affected_history.drop("as_of"))
        latest = all_entries.groupBy("model_name").agg(
            F.max("logged_at").alias("as_of")
        )
        with_as_of = lookup_join(
            monitoring.deduplicate_entries(all_entries), latest, "model_name"
        )
        is_recent = (
            F.unix_micros("as_of") - F.unix_micros("logged_at") <= days * MICROS_PER_DAY
        )
        recent = look_back.replace(commit, with_as_of.where(is_recent))
        new_verdicts = monitoring.detect_degradation(
            recent, rule, also=[F.max("as_of").alias("as_of")]
        )
        get_verdicts_table(folder).replace(commit, new_verdicts)

    projected = entries.select(
        *monitoring.ENTRY_KEY, "logged_at", "has_labels", *monitoring.METRICS
    )
    return start_micro_batches(projected, folder, update_verdicts, interval)


def _matching_days_filter(entries: DataFrame) -> Column:
    days = entries.select(F.unix_micros("window_start")).distinct().collect()
    return F.col("window_start").isin(
        [F.timestamp_micros(F.lit(day).cast("bigint")) for (day,) in days]
    )


def _compute_daily_cells(events: DataFrame) -> DataFrame:
    """Compute confusion matrix cells per model version and day from distinct prediction and label rows."""
    is_prediction = F.col("prediction").isNotNull()
    labeled = attach_labels(
        events.where(is_prediction).drop("labeled_at"), events.where(~is_prediction)
    )
    return monitoring.batch_confusion_cells(
        labeled.withColumn("window_start", utc_midnight(F.col("scored_at"))),
        DAILY_ENTRY_KEY,
    )
