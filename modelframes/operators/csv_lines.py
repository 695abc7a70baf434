"""Parse the data lines of uploaded CSV files into typed rows and infer column types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import all_present, column
from modelframes.functions.dialects import PLAIN, Dialect
from modelframes.functions.text import INTEGER_PATTERN, parse_integer, parse_number
from modelframes.operators.relational import with_columns_computed_once

# Field values treated as missing, and the inferred types ordered from narrowest to widest.
MISSING_MARKERS = ("", "NaN", "n/a")
INFERRED_TYPES = ("empty", "long", "double", "string")


def missing_columns(headers: Mapping[str, str]) -> Column:
    """Return the header names required by the model that are missing from the ``header`` column."""
    return F.array_except(
        F.lit(list(headers.values())), F.coalesce("header", F.array())
    )


def parse_label_line(dialect: Dialect = PLAIN) -> Column:
    return parse_integer(dialect.first_field(F.col("label_line")))


def with_raw_fields(
    lines: DataFrame, headers: Mapping[str, str], dialect: Dialect = PLAIN
) -> DataFrame:
    """Add a column with the raw text of each mapped field, even for invalid lines; null if empty or absent."""
    positions = {
        col_name: F.array_position("header", name).cast("int") - 1
        for col_name, name in headers.items()
    }
    values = {
        col_name: F.nullif(F.get("_values", position), F.lit(""))
        for col_name, position in positions.items()
    }
    return (
        with_columns_computed_once(lines, _values=dialect.values(F.col("line")))
        .withColumns(values)
        .drop("_values")
    )


def parse_lines(
    lines: DataFrame,
    headers: Mapping[str, str],
    label: Column | None = None,
    dialect: Dialect = PLAIN,
) -> DataFrame:
    """Parse CSV lines into feature columns; ``headers`` maps each feature column to its header name.

    Adds the features, ``actual`` if a label expression is given, and ``problem``: ``bad_header``, ``open_quote``,
    ``field_count``, ``bad_number`` or null for a valid line. All features of an invalid line are null.
    """
    positions = {
        feature: F.array_position("header", name).cast("int") - 1
        for feature, name in headers.items()
    }
    parsed = with_columns_computed_once(
        lines.withColumn("_fields", dialect.fields(F.col("line"))),
        _has_columns=F.array_min(F.array(*positions.values())) >= 0,
        _is_open=dialect.ends_within_quotes(F.col("line")),
        _fits_header=F.size("_fields") == F.size("header"),
        **{
            feature: parse_number(F.get("_fields", position))
            for feature, position in positions.items()
        },
        **({} if label is None else {"actual": label}),
    )
    problem = (
        F.when(~F.col("_has_columns"), "bad_header")
        .when(F.col("_is_open"), "open_quote")
        .when(~F.col("_fits_header"), "field_count")
        .when(~all_present(headers), "bad_number")
    )
    return (
        parsed.withColumn("problem", problem)
        .withColumns(
            {
                feature: F.when(F.col("problem").isNull(), column(feature))
                for feature in headers
            }
        )
        .drop("_fields", "_has_columns", "_is_open", "_fits_header")
    )


def parse_labeled_lines(
    lines: DataFrame, headers: Mapping[str, str], dialect: Dialect = PLAIN
) -> DataFrame:
    """Parse lines whose last field is the class label; ``problem`` is ``bad_label`` if it is not an integer."""
    parsed = parse_lines(
        lines, headers, parse_integer(F.element_at("_fields", -1)), dialect
    )
    return parsed.withColumn(
        "problem", F.coalesce("problem", F.when(F.col("actual").isNull(), "bad_label"))
    )


def infer_column_types(
    files: DataFrame, lines: DataFrame, dialect: Dialect = PLAIN
) -> DataFrame:
    """Infer the narrowest type of each column in each file, using only lines whose field count matches the header."""
    values = (
        with_columns_computed_once(lines, fields=dialect.fields(F.col("line")))
        .where(F.size("fields") == F.size("header"))
        .select("batch_id", F.posexplode("fields").alias("position", "value"))
    )
    value = F.col("value")
    type_rank = (
        F.when(F.trim(value).isin(*MISSING_MARKERS), INFERRED_TYPES.index("empty"))
        .when(value.rlike(INTEGER_PATTERN), INFERRED_TYPES.index("long"))
        .when(parse_number(value).isNotNull(), INFERRED_TYPES.index("double"))
        .otherwise(INFERRED_TYPES.index("string"))
    )
    column_stats = (
        values.withColumn("width", type_rank)
        .groupBy("batch_id", "position")
        .agg(
            F.max("width").alias("width"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("width") == 0).alias("n_missing"),
        )
    )
    return (
        files.select(
            "batch_id", F.posexplode_outer("header").alias("position", "column_name")
        )
        .where(F.col("position").isNotNull())
        .join(column_stats, ["batch_id", "position"], "left")
        .fillna(0, ["width", "n_rows", "n_missing"])
        .select(
            "batch_id",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            F.get(F.lit(list(INFERRED_TYPES)), "width").alias("inferred_type"),
            "n_rows",
            "n_missing",
        )
    )
