"""A classifier bundled with the imputation and scaling applied to its training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.arrays import VECTOR_COL
from modelframes.functions.columns import column
from modelframes.models.base import Classifier, ModelFamily, Params
from modelframes.models.training_set import TrainingSet
from modelframes.operators.preprocessing import Imputer, Scaler
from modelframes.roles import Roles


@dataclass(frozen=True)
class PreparedClassifier(Classifier):
    """Classifier that imputes and scales raw rows before scoring them.

    ``fills``, ``origins`` and ``units`` map each feature to its fill value, offset and scale, respectively.
    """

    fills: dict[str, float]
    origins: dict[str, float]
    units: dict[str, float]
    inner: Classifier

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        roles: Roles,
        family: ModelFamily,
        params: Params | None = None,
        impute: str = "mean",
        scale: str = "standard",
    ) -> PreparedClassifier:
        """Fit the imputer, scaler and classifier on all labeled rows, including those with missing values.

        A feature whose values are all missing is filled with 0.
        """
        labeled_df = train_df.where(roles.is_labeled())
        fills = {
            name: fill or 0.0
            for name, fill in Imputer.fit(
                labeled_df, roles.features, impute
            ).fills.items()
        }
        imputed_df = Imputer(fills).transform(labeled_df)
        scaler = Scaler.fit(imputed_df, roles.features, scale)
        model = family.fit(
            TrainingSet.of(
                Scaler(scaler.origins, scaler.units).transform(imputed_df), roles
            ),
            params,
        )
        steps = fills, scaler.origins, scaler.units, model
        return cls(model.features, model.classes, *steps, class_names=model.class_names)

    def transform(self, df: DataFrame) -> DataFrame:
        """Score all rows, imputing missing values and counting them in ``n_imputed``.

        The feature columns are returned unchanged.
        """
        self.require_features(df)
        with_raw_df = df.withColumn("_raw", F.struct(*map(column, self.features)))
        scored_df = super().transform(
            Imputer(self.fills).transform(with_raw_df, count_as="n_imputed")
        )
        return scored_df.withColumns(
            {name: F.col("_raw")[name] for name in self.features}
        ).drop("_raw")

    def score_vectors(self, df: DataFrame) -> DataFrame:
        scaled = [
            (F.col(VECTOR_COL)[i] - self.origins[name]) / self.units[name]
            for i, name in enumerate(self.features)
        ]
        return self.inner.score_vectors(df.withColumn(VECTOR_COL, F.array(*scaled)))
