"""Heuristic document filters. Each rule evaluates to true when a text fails it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.llm.frames import id_sort_key
from modelframes.llm.texts import text_digest, text_or_empty, split_words
from modelframes.operators.relational import lookup_join
from modelframes.session import materialize

RULES = ("is_short", "is_repetitive", "is_shouting", "has_symbols", "is_copy")


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds a text must meet. ``symbols`` is a regular expression that must not match anywhere in the text."""

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capital_percent: int = 10
    symbols: str = "[#$%&*|]"


def evaluate_filter_rules(
    docs: DataFrame,
    part: Column,
    thresholds: FilterThresholds = FilterThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with only ``doc_id``, its corpus ``part``, and a flag for each rule in ``RULES``.

    Rules are evaluated independently on the full text; null is treated as empty. Words are case-sensitive, and the
    uppercase ratio is the share of A to Z among all code points. A row is a duplicate if any row with a smaller id has
    the same text, so rows tied for the smallest id are all originals. Null ids sort last. The texts are scanned once,
    and only their digests are shuffled.
    """
    text = F.col("text")
    n_words = F.size("words").cast("bigint")
    n_distinct = F.size(F.array_distinct("words")).cast("bigint")
    n_uppercase = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("bigint")
    texts_df = docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        part.alias("part"),
        text_or_empty(text_col).alias("text"),
    )
    flags_df = materialize(
        texts_df.withColumn("words", split_words(text)).select(
            "doc_id",
            "part",
            (n_words < thresholds.min_words).alias("is_short"),
            (100 * n_distinct < thresholds.min_distinct_percent * n_words).alias(
                "is_repetitive"
            ),
            (
                100 * n_uppercase
                > thresholds.max_capital_percent * F.length(text).cast("bigint")
            ).alias("is_shouting"),
            text.rlike(thresholds.symbols).alias("has_symbols"),
            text_digest(text).alias("digest"),
        )
    )
    digest_groups_df = flags_df.groupBy("digest").agg(
        F.min(id_sort_key("doc_id")).alias("first_id"), F.count("*").alias("n")
    )
    joined_df = lookup_join(
        flags_df, digest_groups_df.where("n > 1").drop("n"), "digest"
    )
    is_duplicate = F.coalesce(id_sort_key("doc_id") > F.col("first_id"), F.lit(False))
    return joined_df.withColumn("is_copy", is_duplicate).select(
        "doc_id", "part", *RULES
    )


def add_label_flags(
    flags_df: DataFrame, labels: DataFrame, *label_cols: str
) -> DataFrame:
    """Add a flag per label column that is true if any row of ``labels`` has a 1 in it for the ``doc_id``."""
    label_flags = [
        F.bool_or(column(name).try_cast("double") == 1).alias(name)
        for name in label_cols
    ]
    return lookup_join(
        flags_df,
        labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(*label_flags),
        "doc_id",
    )
