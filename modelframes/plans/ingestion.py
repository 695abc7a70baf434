"""Ingestion of labeled CSV files into a typed table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.operators.csv_lines import parse_labeled_lines
from modelframes.plans.batch_scoring import (
    validate_files,
    set_aside_files,
    write_rejected_lines,
)
from modelframes.session import run_concurrently, materialize, union_all
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import FEATURE_HEADERS
from modelframes.sources.uploads import Uploads


def ingest_uploads(
    uploads: Uploads, output: str, headers: Mapping[str, str] = FEATURE_HEADERS
) -> DataFrame:
    """Incrementally ingest new files into the output folder. The last field of each line is its class label.

    Commits ``rows``, ``rejected_lines``, ``rejected_files`` and ``files``. Returns every line ingested so far, with
    ``status`` set to ``ok`` or the rejection reason.
    """
    folder = OutputFolder(uploads.spark, output)
    processed_files = folder.appended("files")
    new_uploads = uploads.without(processed_files)
    if processed_files is None or not new_uploads.files.isEmpty():
        is_valid = F.col("problem").isNull()
        parsed = parse_labeled_lines(new_uploads.lines, headers, uploads.dialect).drop(
            "header", "label_line"
        )
        lines = materialize(parsed.withColumn("line", F.when(~is_valid, F.col("line"))))
        valid_rows = lines.where(is_valid).select(
            "batch_id",
            "row_no",
            *map(column, headers),
            F.col("actual").alias("class_label"),
        )
        with folder.commit() as commit:
            run_concurrently(
                folder.spark,
                [
                    lambda: commit.table("rows", valid_rows),
                    lambda: write_rejected_lines(commit, lines, new_uploads.files),
                    lambda: set_aside_files(
                        commit, validate_files(new_uploads.files, headers)
                    ),
                    lambda: commit.table(
                        "files",
                        new_uploads.files.select(
                            "batch_id", "file_path", "received_at"
                        ),
                    ),
                ],
            )
    rejected = folder.appended("rejected_lines").select(
        "batch_id", "row_no", F.col("reason").alias("status")
    )
    return union_all(
        [rejected, folder.appended("rows").withColumn("status", F.lit("ok"))]
    )
