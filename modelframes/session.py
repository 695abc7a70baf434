"""SparkSession configuration and session utilities shared by all jobs."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training and hyperparameter search run hundreds of short queries, so keep codegen and explain overhead low.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_CHECKPOINT_DIR_LOCK = threading.Lock()


def build_session(
    app_name: str = "modelframes",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SETTINGS``, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's part of ``spark.checkpoint.dir``. Only a single-machine session may leave that unset."""
    context = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="modelframes-")
            )
        return context.getCheckpointDir()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, or a negative value if automatic broadcasting is disabled."""
    number, unit = re.fullmatch(
        r"(-?\d+) *([kmgt]?)b?", spark.conf.get(_BROADCAST_SETTING).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. The checkpoint is on shared storage to survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def release_shuffles(df: DataFrame) -> None:
    """Delete a materialized DataFrame's shuffle files without waiting for garbage collection."""
    df.rdd.cleanShuffleDependencies(blocking=True)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files so they do not accumulate on disk across large steps."""
    checkpointed = materialize(df)
    release_shuffles(df)
    return checkpointed


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for repeated scans and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def repartition_small_scan(scan: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions. Larger scans are not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, unique_key)
        if scan.rdd.getNumPartitions() < cores
        else scan
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation embedded in the query plan. Keys not in ``schema`` are ignored."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], parallelism: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
