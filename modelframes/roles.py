"""Column roles of a labeled table: row id, features and label."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row

from modelframes.functions.columns import all_present, column, measured

# Upper bound on label cardinality, which limits the size of per-class collects and broadcasts.
MAX_CLASSES = 1000


@dataclass(frozen=True)
class Roles:
    """Names of the unique id column, the numeric feature columns and the label column.

    Models fitted with these roles retain ``class_names``.
    """

    id: str
    features: tuple[str, ...]
    label: str
    class_names: Mapping[int, str] = field(default_factory=dict, compare=False)

    def named_by(self, classes: DataFrame) -> Roles:
        """Return a copy with class names from a ``(class_label, class_name)`` lookup table."""
        return replace(
            self,
            class_names=dict(
                collect_per_class(classes.select("class_label", "class_name"))
            ),
        )

    def is_labeled(self) -> Column:
        return column(self.label).isNotNull()

    def is_usable(self) -> Column:
        """Return a predicate for valid training rows: those with a label and no missing features."""
        return self.is_labeled() & all_present(self.features)

    def clean(self, df: DataFrame) -> DataFrame:
        """Cast each feature to double and normalize missing values to null."""
        return df.withColumns({name: measured(name) for name in self.features})


def collect_per_class(summary: DataFrame, rows_per_class: int = 1) -> list[Row]:
    """Collect a per-class aggregate, raising ``ValueError`` if the label cardinality is too high."""
    limit = MAX_CLASSES * rows_per_class
    rows = summary.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"The label column has more than {MAX_CLASSES} classes.")
    return rows
