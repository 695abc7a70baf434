"""CSV and JSON I/O with the options shared by all jobs: header row, microsecond timestamps, whitespace preserved."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelframes.functions.columns import column, measured

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Parquet skips data at page granularity, so use small pages for sorted tables that are read with range filters.
ROWS_PER_PAGE = 250
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
_BYTES_PER_CALL = 8 << 20


def read_csv(
    spark: SparkSession, path: str | list[str], schema: str | StructType | None = None
) -> DataFrame:
    """Read CSV with a header row. If ``schema`` is omitted, it is inferred in an extra pass over the files."""
    return spark.read.csv(
        path, schema=schema, header=True, inferSchema=schema is None, escape='"'
    )


def read_labeled_csv(
    spark: SparkSession, path: str, label: str = "class_label"
) -> DataFrame:
    """Read CSV with a header row, renaming the last column to ``label`` and treating the others as features."""
    df = read_csv(spark, path)
    *features, target = df.columns
    return df.select(
        *[measured(name).alias(name) for name in features], column(target).alias(label)
    )


def write_csv(df: DataFrame, path: str) -> None:
    df.write.csv(
        path,
        header=True,
        escape='"',
        timestampFormat=TIMESTAMP_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_json(
    spark: SparkSession, path: str | list[str], schema: str | StructType
) -> DataFrame:
    return spark.read.json(
        path, schema=schema, timestampFormat=TIMESTAMP_FORMAT, mode="FAILFAST"
    )


def write_json(df: DataFrame, path: str) -> None:
    df.write.json(path, timestampFormat=TIMESTAMP_FORMAT)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def write_json_document(spark: SparkSession, document: Any, path: str) -> None:
    """Write a small JSON document, such as settings or fitted statistics, to a new file."""
    write_bytes(spark, json.dumps(document, indent=1).encode(), path)


def read_json_document(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_bytes(spark: SparkSession, content: bytes, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        for start in range(0, len(content), _BYTES_PER_CALL):
            stream.write(content[start : start + _BYTES_PER_CALL])


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return b"".join(iter(lambda: stream.readNBytes(_BYTES_PER_CALL), b""))
