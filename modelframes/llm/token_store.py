"""Store token ids in ORC files sorted by document id, for parallel scans and point lookups."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.llm.frames import estimate_num_partitions
from modelframes.llm.texts import list_array, text_or_empty
from modelframes.llm.tokens import broadcast_encoder

_TOKENS_SCHEMA = "doc_id bigint, start_in_file bigint, n_tokens bigint, ids array<int>"
_FILES_SCHEMA = "file int, file_start bigint, n_documents bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC file layout settings. Each row group of ``index_stride`` rows has an index entry and a Bloom filter.

    A stripe is the unit of read parallelism. Each file is sorted and written by one task, and covers at most
    ``file_text_bytes`` of input text on average.
    """

    stripe_bytes: int = 32 * 2**20
    index_stride: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"
    file_text_bytes: int = 256 * 2**20

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # This format version encodes integers with RLEv2: repeat, delta or bit-packed runs.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_stride,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
    specials_as_text: bool = False,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to the new directory ``path``, sorted by document id.

    ``tokens`` holds one file per document id range and one row per document. ``files`` records each file's offset in
    the global token stream. It is written last, so its presence marks the store as complete. The texts are shuffled
    once, before tokenization, because they are smaller than their token ids. The file count is derived from the total
    text size, with ``spark.sql.shuffle.partitions`` as the minimum.

    A null or empty text is encoded as just ``end_id``. Null document ids sort last, and rows with duplicate ids are all
    written, ordered by text hash. Each text produces one row regardless of length, and empty input produces an empty
    store. Special token strings within a text are encoded as special tokens unless ``specials_as_text`` is set.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file, end_id, specials_as_text)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch, ids, bounds in get_encoder().encode_batches(batches):
            columns = [
                batch["doc_id"],
                token_offset + bounds[:-1],
                np.diff(bounds),
                list_array(ids.view("<i4"), bounds),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start_in_file", "n_tokens", "ids"]
            )
            token_offset += len(ids)

    texts_df = docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    sort_keys = F.col("doc_id").asc_nulls_last(), F.col("tie")
    keyed_df = texts_df.withColumn("tie", F.xxhash64("text"))
    n_files = estimate_num_partitions(docs, layout.file_text_bytes, text_col)
    needs_more_partitions = n_files > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = (
        keyed_df.repartitionByRange(n_files, *sort_keys)
        if needs_more_partitions
        else keyed_df.repartitionByRange(*sort_keys)
    )
    encoded_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_partition, _TOKENS_SCHEMA
    )
    encoded_df.withColumn("file", F.spark_partition_id()).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")

    file_stats_df = (
        _read_token_rows(spark, path)
        .groupBy("file")
        .agg(
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )
    file_start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    file_stats_df.withColumn("file_start", file_start).write.orc(f"{path}/files")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` per document, where ``start`` is its offset in the global token stream.

    Stripes are read in parallel. Filters on ``doc_id`` are pushed down to the ORC reader, which skips files, stripes
    and row groups using their statistics and Bloom filters.
    """
    files_df = (
        spark.read.schema(_FILES_SCHEMA)
        .orc(f"{path}/files")
        .select("file", "file_start")
    )
    start = F.col("file_start") + F.col("start_in_file")
    return (
        _read_token_rows(spark, path)
        .join(files_df, "file")
        .select("doc_id", start.alias("start"), "n_tokens", "ids")
    )


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_TOKENS_SCHEMA}, file int").orc(f"{path}/tokens")
