"""Normalize a labeled Parquet or CSV table to the schema that training jobs expect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from modelframes.functions.columns import column, measured
from modelframes.operators.preprocessing import encode_labels
from modelframes.roles import Roles
from modelframes.session import materialize


@dataclass(frozen=True)
class LabeledTable:
    """A training dataset. ``rows`` has a unique id and an integer label; ``classes`` maps labels to class names."""

    rows: DataFrame
    roles: Roles
    classes: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str | None = None,
        features: Sequence[str] | None = None,
        row_id: str | None = None,
    ) -> LabeledTable:
        """Build from ``df``. By default, the last column is the label and other numeric, non-id columns are features.

        Non-integer labels are encoded in sorted order. If ``row_id`` is omitted, ids are generated from row position
        and checkpointed so they stay stable across task retries.
        """
        label = label or df.columns[-1]
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        features = tuple(
            features or (name for name in numeric_cols if name not in (label, row_id))
        )
        missing_cols = [
            name
            for name in (label, row_id, *features)
            if name is not None and name not in df.columns
        ]
        if missing_cols or not features:
            raise ValueError(
                f"The table lacks the columns {missing_cols}."
                if missing_cols
                else "The table has no features."
            )

        if row_id is None:
            df, row_id = (
                materialize(df.withColumn("_row_id", F.monotonically_increasing_id())),
                "_row_id",
            )
        if label in numeric_cols and df.where(measured(label) % 1 != 0).isEmpty():
            df = df.withColumn(label, column(label).try_cast("bigint"))
        labeled_df = df.withColumn("_class_name", column(label).cast("string"))
        if not isinstance(df.schema[label].dataType, IntegralType):
            labeled_df = encode_labels(
                labeled_df.drop(label), "_class_name", "_code"
            ).withColumnRenamed("_code", label)
        classes = labeled_df.select(
            column(label).alias("class_label"), F.col("_class_name").alias("class_name")
        )
        return cls(
            labeled_df.drop("_class_name"),
            Roles(row_id, features, label),
            classes.dropna().distinct(),
        )

    def named_roles(self) -> Roles:
        """Return the column roles with class names attached, so that trained models retain them."""
        return self.roles.named_by(self.classes)
