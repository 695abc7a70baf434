"""Compare two registered model versions on labeled files or a holdout set to decide on promotion or rollback."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.functions.significance import significantly_better
from modelframes.operators import challenge, csv_lines, evaluation, registry
from modelframes.operators.linear_contests import count_linear_paired_cells
from modelframes.operators.monitoring import (
    DegradationRule,
    LookBack,
    detect_degradation,
)
from modelframes.operators.registry import ARCHIVED, PRODUCTION, STAGING
from modelframes.operators.relational import lookup_join
from modelframes.plans.batch_scoring import set_aside_files
from modelframes.plans.registration import put_live
from modelframes.plans.run_models import (
    RequiredScorers,
    resolve_classifier,
    with_predictions,
)
from modelframes.roles import Roles
from modelframes.session import run_concurrently, materialize, new_scratch_path
from modelframes.sources.output import Commit, OutputFolder
from modelframes.sources.tables import FEATURE_HEADERS
from modelframes.sources.uploads import Uploads

_COMPARISON_KEY = ("model_name", "champion_version", "challenger_version")
_MODELS = ("champion_model", "challenger_model")


def validate_uploads(
    uploads: Uploads,
    versions: DataFrame,
    runs: DataFrame,
    output_path: str,
    champion: int | str = PRODUCTION,
    challenger: int | str = STAGING,
    confidence: float = 0.95,
    promote: bool = False,
    headers: Mapping[str, str] = FEATURE_HEADERS,
) -> DataFrame:
    """Evaluate two versions (by number or stage) of each file's model on that file and recommend an action.

    Commits ``validations``, ``comparisons``, ``confusion_matrices`` and ``rejected_files``. With ``promote``, also
    commits ``model_versions`` with the recommended challengers in Production. Returns the validations.
    """
    missing_cols = csv_lines.missing_columns(headers).alias("missing_columns")
    file_metadata = uploads.files.select(
        "batch_id", "file_path", "model_name", "is_hidden", "n_lines", missing_cols
    )
    files = materialize(
        lookup_join(
            file_metadata,
            _build_model_pairs(versions, runs, champion, challenger),
            "model_name",
        )
    )
    group_cols = ["batch_id", *_COMPARISON_KEY]
    pairs = _score_paired_lines(uploads, files.select(*group_cols, *_MODELS), headers)
    cells = materialize(challenge.paired_cells(pairs, group_cols))

    rejection_reason = F.coalesce(
        F.when(F.col("is_hidden"), "hidden_name"),
        _missing_model_reason(),
        F.when(
            (F.col("n_lines") > 0) & (F.size("missing_columns") > 0), "bad_header"
        ).otherwise("no_labeled_lines"),
    )
    rejected = files.join(cells, "batch_id", "anti").withColumn(
        "problem", rejection_reason
    )
    folder = OutputFolder(uploads.spark, output_path)
    write_rejections = partial(set_aside_files, files=rejected)
    return _commit_validation_results(
        folder,
        cells,
        group_cols,
        confidence,
        write_rejections,
        versions if promote else None,
    )


def validate_on_holdout(
    holdout: DataFrame,
    roles: Roles,
    versions: DataFrame,
    runs: DataFrame,
    output_path: str,
    champion: int | str = PRODUCTION,
    challenger: int | str = STAGING,
    confidence: float = 0.95,
    promote: bool = False,
    model_name: str | None = None,
) -> DataFrame:
    """Compare two versions of every model, or only of ``model_name``, on all usable rows of a holdout table.

    Commits the same outputs as ``validate_uploads``, except that ``rejected_models``, with a reason for each model,
    replaces ``rejected_files``.
    """
    selected_versions = (
        versions
        if model_name is None
        else versions.where(F.col("model_name") == model_name)
    )
    model_names = selected_versions.select("model_name").distinct()
    model_pairs = materialize(
        model_names.join(
            _build_model_pairs(selected_versions, runs, champion, challenger),
            "model_name",
            "left",
        )
    )
    usable_df = holdout.where(roles.is_usable())
    cells = _compute_holdout_cells(usable_df, roles, model_pairs.dropna(subset=_MODELS))

    rejection_reason = F.coalesce(
        _missing_model_reason(), F.lit("no_labeled_rows")
    ).alias("reason")
    rejected = model_pairs.join(cells, "model_name", "anti").select(
        *_COMPARISON_KEY, rejection_reason
    )
    write_rejections = partial(Commit.table, name="rejected_models", df=rejected)
    folder = OutputFolder(holdout.sparkSession, output_path)
    versioned_cells = cells.join(model_pairs.select(*_COMPARISON_KEY), "model_name")
    return _commit_validation_results(
        folder,
        versioned_cells,
        _COMPARISON_KEY,
        confidence,
        write_rejections,
        versions if promote else None,
    )


def roll_back_degraded(
    log: DataFrame,
    uploads: Uploads,
    versions: DataFrame,
    runs: DataFrame,
    output_path: str,
    lookback: LookBack,
    rule: DegradationRule = DegradationRule(),
    confidence: float = 0.95,
    headers: Mapping[str, str] = FEATURE_HEADERS,
) -> DataFrame:
    """Roll back a degraded model if its previous version is significantly better on the model's files combined.

    The previous version is the highest archived version below the Production one. Commits ``model_versions`` and
    returns ``rollbacks``, with one row per degraded model in Production.
    """
    folder = OutputFolder(uploads.spark, output_path)
    degraded = (
        detect_degradation(lookback.entries(log), rule)
        .where("degraded")
        .select("model_name", "degradation")
    )
    current_versions = registry.select_versions(versions, PRODUCTION, "champion")
    older_versions = lookup_join(
        versions, current_versions, "model_name", "inner"
    ).where("model_version < champion_version")
    model_pairs = degraded.join(current_versions, "model_name").join(
        registry.select_versions(older_versions, ARCHIVED, "challenger"),
        "model_name",
        "left",
    )
    model_pairs = materialize(_attach_models(model_pairs, runs))

    files = lookup_join(
        uploads.files.select("batch_id", "model_name"),
        model_pairs,
        "model_name",
        "inner",
    )
    cells = challenge.paired_cells(
        _score_paired_lines(uploads, files, headers), ["model_name"]
    )
    should_roll_back = significantly_better(
        F.col("challenger_only"), F.col("champion_only"), confidence
    )
    decisions = (
        model_pairs.join(
            challenge.paired_outcomes(cells, ["model_name"]), "model_name", "left"
        )
        .fillna(0, ["n_samples", *challenge.OUTCOMES])
        .select(
            "model_name",
            "degradation",
            F.col("champion_version").alias("current_version"),
            F.col("challenger_version").alias("previous_version"),
            "n_samples",
            F.col("champion_only").alias("current_only"),
            F.col("challenger_only").alias("previous_only"),
            should_roll_back.alias("rolled_back"),
            F.when(should_roll_back, F.col("challenger_version"))
            .otherwise(F.col("champion_version"))
            .alias("live_version"),
        )
    )
    with folder.commit() as commit:
        put_live(
            commit, versions, commit.table("rollbacks", decisions).where("rolled_back")
        )
    return folder.latest("rollbacks")


def _attach_models(model_pairs: DataFrame, runs: DataFrame) -> DataFrame:
    for arm in challenge.ARMS:
        model_pairs = registry.with_saved_model(
            model_pairs, runs, f"{arm}_run_id", f"{arm}_model"
        )
    return model_pairs


def _build_model_pairs(
    versions: DataFrame, runs: DataFrame, champion: int | str, challenger: int | str
) -> DataFrame:
    champions = registry.select_versions(versions, champion, "champion")
    challengers = registry.select_versions(versions, challenger, "challenger")
    return _attach_models(champions.join(challengers, "model_name", "full"), runs)


def _missing_model_reason() -> Column:
    return F.coalesce(
        *[F.when(F.col(f"{arm}_model").isNull(), f"no_{arm}") for arm in challenge.ARMS]
    )


def _commit_validation_results(
    folder: OutputFolder,
    cells: DataFrame,
    group_cols: Sequence[str],
    confidence: float,
    write_rejections: Callable[[Commit], object],
    versions_to_update: DataFrame | None,
) -> DataFrame:
    scorecards = challenge.with_recommendation(
        challenge.scorecard(cells, group_cols), confidence
    )
    confusion_matrices = evaluation.confusion_matrix(
        challenge.cells_by_arm(cells), [*group_cols, "arm"]
    )
    with folder.commit() as commit:
        validations, *_ = run_concurrently(
            folder.spark,
            [
                lambda: commit.table("validations", scorecards),
                lambda: commit.table("confusion_matrices", confusion_matrices),
                lambda: write_rejections(commit),
            ],
        )
        commit.table("comparisons", challenge.compare_metrics(validations, group_cols))
        if versions_to_update is not None:
            promotions = validations.where("recommendation = 'promote'").select(
                "model_name", "challenger_version"
            )
            put_live(
                commit,
                versions_to_update,
                promotions.toDF("model_name", "live_version").distinct(),
            )
    return folder.latest("validations")


def _score_paired_lines(
    uploads: Uploads, files: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Score valid, labeled lines with both champion and challenger. Files missing either model are not parsed."""
    eligible_files = files.dropna(subset=_MODELS)
    parsed = csv_lines.parse_labeled_lines(
        uploads.lines_with(eligible_files), headers, uploads.dialect
    )
    pairs = parsed.where(F.col("problem").isNull()).drop("header", "line")
    for arm, model_col in zip(challenge.ARMS, _MODELS):
        scored = with_predictions(
            pairs, list(headers), RequiredScorers.of(eligible_files, model_col)
        )
        pairs = scored.withColumnRenamed("prediction", arm).drop(model_col)
    return pairs


def _compute_holdout_cells(
    df: DataFrame, roles: Roles, model_pairs: DataFrame
) -> DataFrame:
    """Materialize paired cell counts by ``model_name``. Linear model pairs are scored together, others sequentially."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "holdout-cells")
    scorers = [F.col(model_col)["linear"] for model_col in _MODELS]
    is_linear = scorers[0].isNotNull() & scorers[1].isNotNull()
    count_linear_paired_cells(
        df, roles, model_pairs.where(is_linear).select("model_name", *scorers)
    ).write.parquet(path)

    labeled = df.select(
        *map(column, roles.features), column(roles.label).cast("bigint").alias("actual")
    )
    for model_pair in model_pairs.where(~is_linear).toLocalIterator():
        pairs = labeled.withColumn("model_name", F.lit(model_pair.model_name))
        for arm, model_col in zip(challenge.ARMS, _MODELS):
            scored = resolve_classifier(
                spark, model_pair[model_col], roles.features
            ).transform(pairs)
            pairs = scored.select(
                *map(column, pairs.columns), F.col("prediction").alias(arm)
            )
        challenge.paired_cells(pairs, ["model_name"]).write.parquet(path, mode="append")
    return spark.read.parquet(path)
