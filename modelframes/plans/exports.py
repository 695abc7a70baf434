"""Export jobs that write samples and run results in formats for downstream tools."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from modelframes.functions.columns import column, measured
from modelframes.operators.runs import (
    FACT_KEY,
    upsert_facts,
    nest_run_results,
    build_run_facts,
)
from modelframes.operators.splitting import sample_rows
from modelframes.session import materialize
from modelframes.sources.files import read_csv, read_json
from modelframes.sources.keyed_table import KeyedTable
from modelframes.sources.output import OutputFolder


def export_csv(df: DataFrame, output: str, name: str) -> DataFrame:
    """Commit a DataFrame as CSV with a header row, then read it back with the same schema."""
    folder = OutputFolder(df.sparkSession, output)
    with folder.commit() as commit:
        commit.csv(name, df)
    return read_csv(folder.spark, folder.latest_path(name), df.schema)


def export_json(df: DataFrame, output: str, name: str, source: str) -> DataFrame:
    """Commit a table as JSON lines beside ``metadata.json``, and return it as read back with its schema."""
    folder = OutputFolder(df.sparkSession, output)
    observation = Observation()
    with folder.commit() as commit:
        commit.json(
            name, df.observe(observation, F.count(F.lit(1)).alias("record_count"))
        )
        metadata = {
            "source": source,
            "exported_at": datetime.now(timezone.utc).isoformat(),
            **observation.get,
        }
        commit.document(
            "metadata.json", {**metadata, "schema": df.schema.simpleString()}
        )
    return read_json(folder.spark, folder.latest_path(name), df.schema)


def export_sample(
    df: DataFrame,
    row_id: str,
    headers: Mapping[str, str],
    output: str,
    n_rows: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Commit a random ``sample`` as CSV input for the scoring jobs, with features renamed to headers and no labels."""
    features = [measured(feature).alias(header) for feature, header in headers.items()]
    sample = (
        sample_rows(df, row_id, n_rows, seed)
        .select("sample_no", column(row_id), *features)
        .orderBy("sample_no")
    )
    return export_csv(sample, output, "sample").withColumnsRenamed(
        {header: feature for feature, header in headers.items()}
    )


def export_run_results(
    runs: DataFrame, run_metrics: DataFrame, output: str, source: str
) -> DataFrame:
    """Commit one nested JSON record per run as ``run_results``."""
    return export_json(
        nest_run_results(runs, run_metrics), output, "run_results", source
    )


def load_run_facts(runs: DataFrame, run_metrics: DataFrame, output: str) -> DataFrame:
    """Upsert parameters and metrics into the ``run_facts`` table and return it. Only new or changed facts are written.

    Files are sorted by experiment, so filtering on one experiment skips nearly all of them. Unlike partitioning by
    experiment, this avoids both the small files problem and skew from one task handling a large experiment.
    """
    folder = OutputFolder(runs.sparkSession, output)
    fact_table = KeyedTable(
        folder, "run_facts", FACT_KEY, order=("experiment", "run_id", "fact_name")
    )
    existing = fact_table.read()
    updates = build_run_facts(runs, run_metrics)
    if existing is not None:
        updates = materialize(updates)
        matched = existing.join(updates, list(FACT_KEY), "semi").select(
            *updates.columns
        )
        updates = upsert_facts(matched, updates).subtract(matched)
    with folder.commit() as commit:
        fact_table.replace(commit, updates)
    return fact_table.read()
