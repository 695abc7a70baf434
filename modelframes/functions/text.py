"""Strict parsing of comma-separated text. Spark's casts alone would also accept ``NaN``, ``4d`` or ``0x1p3``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelframes.functions.columns import finite_or_null

# ASCII integers that always fit in a bigint, and ASCII decimals with an optional decimal point and exponent.
INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def split_lines(text: Column) -> Column:
    """Split LF or CRLF text into non-blank lines. Null text returns an empty array."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.trim(line) != ""
    )


def split_fields(line: Column) -> Column:
    """Split a line on every comma. Quoting is not supported."""
    return F.split(line, ",")


def split_trimmed_fields(line: Column) -> Column:
    return F.transform(split_fields(line), lambda field: F.trim(field))


def parse_number(field: Column) -> Column:
    """Parse a field as a finite double, ignoring surrounding spaces; null if invalid."""
    return F.when(field.rlike(NUMBER_PATTERN), finite_or_null(field.try_cast("double")))


def parse_integer(field: Column) -> Column:
    """Parse a field as a bigint, ignoring surrounding spaces; null if invalid."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))
