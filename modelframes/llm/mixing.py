"""Resample the sources of a corpus to target weights by including each document an integer number of times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column, finite_or_null, ratio_or_zero
from modelframes.llm.frames import unique_column_name
from modelframes.llm.pivotal import apply_dependent_rounding
from modelframes.llm.texts import text_or_empty, split_words
from modelframes.operators.relational import lookup_join
from modelframes.session import materialize

# Rows are replicated in chunks of this size to avoid building an array with one element per copy.
_STRETCH = 2**16


@dataclass(frozen=True)
class MixConfig:
    """Mix parameters. The mix targets ``volume`` times the corpus word count, with at most ``max_epochs`` per source.

    ``fan_in`` is the branching factor of the tree used to round the copy counts.
    """

    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0
    fan_in: int = 512

    def __post_init__(self) -> None:
        if not (0 <= self.volume < float("inf") and 0 < self.max_epochs < float("inf")):
            raise ValueError(
                f"volume must not be negative, max_epochs must be positive, and both finite: {self}"
            )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute the number of copies of each document in the mix. ``weights`` has ``source`` and ``weight`` columns.

    Returns one row per input row, with only these columns: ``doc_id``, ``source``, ``text_hash``, ``size`` in words,
    the source's ``source_size`` and ``target``, ``copies``, and ``taken`` (the total words across those copies).

    Each document's expected copy count is target / source_size, which is rounded down or up. Dependent rounding keeps
    each source within one document of its target. The plan is deterministic for the same rows and seed on any cluster.
    The texts are scanned once, are never shuffled, and can be of any length.

    A null or blank text has size 0. Null is a valid source and a valid id. Duplicate rows are all counted. Empty input
    returns an empty plan. See ``compute_source_targets`` for how missing, invalid and duplicate weights are handled.
    """
    text = text_or_empty(text_col)
    distinct_df = materialize(
        docs.select(
            *_document_key_columns(id_col, text_col, source_col),
            F.size(split_words(text)).cast("bigint").alias("size"),
        )
        .groupBy("doc_id", "source", "text_hash", "size")
        .agg(F.count("*").alias("n_rows"))
    )
    size_aggs = F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count(
        "*"
    ).alias("group_items")
    targets_df = compute_source_targets(
        distinct_df.groupBy("source").agg(*size_aggs), weights, config
    )
    n_items, max_group_items = targets_df.agg(
        F.sum("group_items"), F.max("group_items")
    ).first()

    epochs = F.least(
        ratio_or_zero(F.col("target"), F.col("source_size")),
        F.lit(float(config.max_epochs)),
    )
    items_df = lookup_join(distinct_df, targets_df, "source").withColumns(
        {
            "expected": epochs * F.col("n_rows"),
            "group_key": F.xxhash64("source"),
            "item_key": F.xxhash64("doc_id", "text_hash", F.lit(config.seed)),
        }
    )
    rounded_df = apply_dependent_rounding(
        items_df, n_items or 0, max_group_items or 0, config.fan_in, config.seed
    )

    # Duplicate rows were rounded as a single item, so distribute its copies evenly among them.
    copies_per_row = F.expr("(copies + row_no) DIV n_rows")
    plan_df = _repeat_rows(rounded_df, F.col("n_rows"), "row_no").withColumn(
        "copies", copies_per_row
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        "doc_id",
        "source",
        "text_hash",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words,
    )


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    The total volume is allocated by weight. Any excess over a source's ``max_epochs`` cap is redistributed among the
    others until none exceeds its cap; if all are capped, the mix falls short of its volume. Each iteration is a single
    aggregation, so this scales to high-cardinality sources such as web hosts.

    A source without a positive, finite weight gets a target of 0. If a source has several weights, the highest is used.
    """
    valid_weight = F.greatest(
        finite_or_null(F.col("weight").cast("double")), F.lit(0.0)
    )
    max_weights_df = weights.groupBy(
        F.col("source").cast("string").alias("source")
    ).agg(F.max(valid_weight).alias("weight"))
    weighted_df = materialize(
        lookup_join(sources, max_weights_df, "source").fillna(0.0, ["weight"])
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_words = F.sum(size) * float(config.volume) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        (next_words_per_weight,) = weighted_df.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return weighted_df.withColumn(
                "target", F.least(weight * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def apply_mix_plan(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each document according to ``plan``, keeping all columns and adding a 0-based ``copy_no``.

    Rows are first deduplicated by id, source and text. An existing ``copy_no`` column is overwritten.
    """
    join_key = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "n_copies")
    copy_counts_df = plan.groupBy(
        F.struct("doc_id", "source", "text_hash").alias(join_key)
    ).agg(F.sum("copies").alias(copies_col))
    distinct_df = docs.withColumn(
        join_key, F.struct(*_document_key_columns(id_col, text_col, source_col))
    ).dropDuplicates([join_key])
    return _repeat_rows(
        distinct_df.join(copy_counts_df, join_key), F.col(copies_col), "copy_no"
    ).drop(join_key, copies_col)


def _document_key_columns(id_col: str, text_col: str, source_col: str) -> list[Column]:
    return [
        column(id_col).cast("bigint").alias("doc_id"),
        column(source_col).cast("string").alias("source"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    ]


def _repeat_rows(df: DataFrame, n_copies: Column, index_col: str) -> DataFrame:
    chunks_df = df.where(n_copies > 0).withColumn(
        index_col, F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(_STRETCH)))
    )
    return chunks_df.withColumn(
        index_col,
        F.explode(
            F.sequence(index_col, F.least(F.col(index_col) + _STRETCH, n_copies) - 1)
        ),
    )
