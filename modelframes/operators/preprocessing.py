"""Feature transformers. ``fit`` aggregates a few statistics per feature; ``transform`` is a projection.

These are implemented as column expressions because the MLlib equivalents have slightly different semantics (sample
standard deviation, approximate median, different polynomial term order).
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import combinations_with_replacement
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from modelframes.functions.columns import column, measured, total, snap_to_zero
from modelframes.operators.profiling import anova_f_scores, unpivot_features
from modelframes.operators.quantiles import exact_quantiles, cumulative_value_counts
from modelframes.operators.relational import lookup_join, with_row_numbers

IMPUTE_STRATEGIES = ("mean", "median", "approximate_median", "mode")
SCALING_METHODS = ("standard", "minmax")


@dataclass(frozen=True)
class Imputer:
    """Replaces null and NaN with a per-feature fill value, which is None if the feature had no values when fitted."""

    fills: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], strategy: str = "mean"
    ) -> Imputer:
        """Compute fill values. ``mode`` breaks ties by smallest value; ``approximate_median`` has at most 0.01% rank error."""
        if strategy not in IMPUTE_STRATEGIES:
            raise ValueError(
                f"strategy must be one of {IMPUTE_STRATEGIES}, not {strategy!r}"
            )
        if strategy == "mean":
            return cls(
                dict(
                    zip(
                        features,
                        df.agg(*[F.avg(measured(name)) for name in features]).first(),
                    )
                )
            )
        if strategy == "approximate_median":
            medians = [
                F.percentile_approx(measured(name), 0.5, 10_000) for name in features
            ]
            return cls(dict(zip(features, df.agg(*medians).first())))

        long_df = unpivot_features(df, features)
        if strategy == "median":
            fills = exact_quantiles(
                cumulative_value_counts(long_df, ["feature"], "value"),
                ["feature"],
                "value",
                {"fill": 0.5},
            )
        else:
            counts = long_df.groupBy("feature", "value").count()
            fills = counts.groupBy("feature").agg(
                F.min_by("value", F.struct(-F.col("count"), "value"))
            )
        return cls({**dict.fromkeys(features), **dict(fills.collect())})

    def transform(self, df: DataFrame, count_as: str | None = None) -> DataFrame:
        """Impute missing values. ``count_as`` names an optional column for the number of values imputed per row."""
        imputed_cols = {
            name: F.coalesce(measured(name), F.lit(fill))
            for name, fill in self.fills.items()
        }
        if count_as:
            missing_flags = [
                measured(name).isNull().cast("int")
                for name, fill in self.fills.items()
                if fill is not None
            ]
            imputed_cols[count_as] = total([F.lit(0), *missing_flags])
        return df.withColumns(imputed_cols)


@dataclass(frozen=True)
class Scaler:
    """Scales each feature as ``(value - origin) / unit``. Results within ``noise`` of zero are set to zero."""

    origins: dict[str, float | None]
    units: dict[str, float]
    noise: float = 0.0

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], method: str = "standard"
    ) -> Scaler:
        """Fit on the mean and population stddev (``standard``) or the range (``minmax``). Constant features get scale 1."""
        if method not in SCALING_METHODS:
            raise ValueError(f"method must be one of {SCALING_METHODS}, not {method!r}")
        stats = [
            F.array(F.min(value), F.max(value), F.avg(value), F.stddev_pop(value))
            for value in map(measured, features)
        ]
        offsets, scales = {}, {}
        for name, (low, high, mean, stddev) in zip(features, df.agg(*stats).first()):
            if low == high:
                offsets[name], scales[name] = low, 1.0
            elif method == "standard":
                offsets[name], scales[name] = mean, stddev or 1.0
            else:
                offsets[name], scales[name] = low, high - low
        return cls(offsets, scales, noise=1e-9 if method == "standard" else 0.0)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: snap_to_zero(
                    (measured(name) - F.lit(offset)) / self.units[name], self.noise
                )
                for name, offset in self.origins.items()
            }
        )


@dataclass(frozen=True)
class PolynomialTerms:
    """Polynomial feature expansion. ``factors`` maps each term's name to the features it multiplies."""

    factors: dict[str, list[str]]

    @classmethod
    def of(
        cls, features: Sequence[str], degree: int = 2, include_bias: bool = False
    ) -> PolynomialTerms:
        """Generate all monomials up to ``degree``, ordered and named like ``1, a, b, a^2, a b, b^2``."""
        if degree < 1:
            raise ValueError(f"degree must be at least 1, not {degree}")
        terms = {}
        for term_degree in range(0 if include_bias else 1, degree + 1):
            for factors in combinations_with_replacement(features, term_degree):
                powers = (
                    name if power == 1 else f"{name}^{power}"
                    for name, power in Counter(factors).items()
                )
                terms[" ".join(powers) or "1"] = list(factors)
        return cls(terms)

    @property
    def names(self) -> list[str]:
        return list(self.factors)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: reduce(operator.mul, map(measured, factors), F.lit(1.0))
                for name, factors in self.factors.items()
            }
        )


@dataclass(frozen=True)
class FeatureSelector:
    """Selects the top features by ANOVA F-score. ``kept`` lists them in their original order."""

    scores: dict[str, float | None]
    kept: list[str]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, k: int = 3
    ) -> FeatureSelector:
        """Score each feature on its non-missing values. Undefined scores rank last; ties keep the later feature."""
        long_df = unpivot_features(df, features, keep=[label])
        scores_df = anova_f_scores(long_df, label).select("feature", "f_score")
        scores = {**dict.fromkeys(features), **dict(scores_df.collect())}
        sorted_features = sorted(
            features, key=lambda name: -1.0 if scores[name] is None else scores[name]
        )
        top_features = sorted_features[::-1][:k]
        return cls(scores, [name for name in features if name in top_features])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*[name for name in self.scores if name not in self.kept])


@dataclass(frozen=True)
class Preprocessor:
    """Applies imputation, polynomial expansion, scaling and feature selection in order, all fitted on the same rows."""

    imputer: Imputer
    terms: PolynomialTerms
    scaler: Scaler
    selector: FeatureSelector

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
        strategy: str = "mean",
        degree: int = 2,
        method: str = "standard",
        k: int = 3,
    ) -> Preprocessor:
        imputer = Imputer.fit(train_df, features, strategy)
        terms = PolynomialTerms.of(features, degree)
        expanded = terms.transform(imputer.transform(train_df))
        # The F-score is scale-invariant, so the selector can be fitted on unscaled features.
        selector = FeatureSelector.fit(expanded, terms.names, label, k)
        return cls(
            imputer, terms, Scaler.fit(expanded, selector.kept, method), selector
        )

    def transform(self, df: DataFrame) -> DataFrame:
        for step in (self.imputer, self.terms, self.scaler, self.selector):
            df = step.transform(df)
        return df

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Preprocessor:
        return cls(
            Imputer(**document["imputer"]),
            PolynomialTerms(**document["terms"]),
            Scaler(**document["scaler"]),
            FeatureSelector(**document["selector"]),
        )


def encode_labels(df: DataFrame, label: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the label's 0-based index among the distinct labels, sorted by code point.

    Numeric labels are copied unchanged. The mapping stays in a DataFrame, so label cardinality is not limited.
    """
    if isinstance(df.schema[label].dataType, NumericType):
        return df.withColumn(output_col, column(label))
    labels = df.select(column(label)).where(column(label).isNotNull()).distinct()
    mapping = with_row_numbers(labels, [], [column(label)], output_col).withColumn(
        output_col, (F.col(output_col) - 1).cast("int")
    )
    return lookup_join(df, mapping, label)
