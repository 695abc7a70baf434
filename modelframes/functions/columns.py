"""Small column helpers shared by all operators."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots, spaces or backticks."""
    return F.col(quoted(name))


def measured(name: str) -> Column:
    """Cast the column to double and replace NaN with null, since Spark propagates NaN through aggregates."""
    return F.expr(f"nanvl(double({quoted(name)}), null)")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def all_present(names: Iterable[str]) -> Column:
    """Return a predicate that is true when none of the columns is null or NaN."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND NOT isnan(double({name}))"
            for name in map(quoted, names)
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_for_comparison(value: Column) -> Column:
    """Round to 12 decimals so that floating-point summation order does not affect thresholds, ties or ranks."""
    return F.round(value, 12)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with zero to suppress floating-point noise."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def invert_order(value: Column) -> Column:
    """Reverse integer sort order without overflow, so that ``max`` picks the lowest. Applying it twice is a no-op."""
    return F.bitwise_not(value)


def most_frequent(values: Column) -> Column:
    """Return the mode of a short integer array, breaking ties by lowest value, or null if the array is empty."""

    def sort_key(value: Column) -> Column:
        return F.struct(
            -F.size(F.array_remove(values, value)), invert_order(value).alias("tie")
        )

    return invert_order(F.array_max(F.transform(values, sort_key))["tie"])


def in_hash_sample(hash_col: Column, fraction: float) -> Column:
    """Return a predicate that samples about ``fraction`` of all hash values, independent of partitioning."""
    return F.pmod(hash_col, F.lit(2**40)) < fraction * 2**40


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a literal column of the given type from nested lists and dicts."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def utc_midnight(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC day, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))
