"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.llm.sieve import bloom_filtered_join
from modelframes.llm.texts import text_or_empty
from modelframes.session import materialize, new_scratch_path

# Row limit for broadcasting a table with a few fixed-width columns (about 30 MB).
BROADCAST_ROWS = 500_000
_ROWS_PER_TASK = 50_000
# Estimated overhead per shuffled row, excluding its text.
_ROW_BYTES = 32
MAX_ID = 2**63 - 1


def id_sort_key(id_col: str) -> Column:
    """Return the id as a non-null sort key, with null ids sorting last."""
    return F.coalesce(column(id_col).cast("bigint"), F.lit(MAX_ID))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name


def default_num_partitions(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_num_partitions(
    docs: DataFrame, partition_bytes: int, text_col: str = "text"
) -> int:
    """Estimate how many partitions of ``partition_bytes`` the texts need, at least 1. Triggers one scan."""
    if partition_bytes < 1:
        raise ValueError("A part must hold at least one byte.")
    row_bytes = (
        F.coalesce(F.octet_length(column(text_col).cast("string")), F.lit(0)).cast(
            "bigint"
        )
        + _ROW_BYTES
    )
    return max(
        math.ceil((docs.agg(F.sum(row_bytes)).first()[0] or 0) / partition_bytes), 1
    )


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back. Unlike a checkpoint, this allows column pruning."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(narrow_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table of fixed-width columns. Return it coalesced to suit its size, along with its row count."""
    narrow_df = materialize(narrow_df)
    n_rows = narrow_df.count()
    return narrow_df.coalesce(1 + n_rows // _ROWS_PER_TASK), n_rows


def broadcast_if_small(narrow_df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Broadcast a table of fixed-width columns if it is small. Counts the rows unless ``at_most`` gives a bound."""
    if at_most is None:
        narrow_df, at_most = materialize_and_count(narrow_df)
    return F.broadcast(narrow_df) if at_most <= BROADCAST_ROWS else narrow_df


def join_to_texts(
    texts: DataFrame, narrow_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a table of fixed-width columns to wide rows, using a broadcast if it is small and a Bloom filter if not."""
    narrow_df, n_rows = materialize_and_count(narrow_df)
    return (
        texts.join(F.broadcast(narrow_df), on, how)
        if n_rows <= BROADCAST_ROWS
        else bloom_filtered_join(texts, narrow_df, on, how)
    )


def join_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Return ``(id, text, label)`` for the documents labeled 0 or 1 in ``labels``.

    Other label values and null ids are ignored, labels are deduplicated, and ids with conflicting labels are dropped.
    """
    valid_labels_df = (
        labels.select(
            column(id_col).cast("bigint").alias("id"),
            column(label_col).try_cast("int").alias("label"),
        )
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )
    texts_df = docs.select(
        column(id_col).cast("bigint").alias("id"), column(text_col).alias("text")
    )
    return join_to_texts(texts_df, valid_labels_df, "id").withColumn(
        "text", text_or_empty("text")
    )
