"""Read and write uploaded CSV files, each with its own header and model selector.

Lines end in LF or CRLF, and blank lines are skipped. The first remaining line is the header; the rest are data lines,
numbered from 1 as ``row_no``. Every comma is a delimiter unless the files are read with the ``QUOTED`` dialect, where
a "line" is a full record and may contain quoted line breaks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelframes.functions.dialects import PLAIN, Dialect
from modelframes.operators.relational import lookup_join
from modelframes.session import materialize
from modelframes.sources.csv_records import list_input_files, scan_records

# Approximate maximum lines per output file, and the size of the chunks of consecutive lines kept in the same file.
_LINES_PER_FILE = 1_000_000
_LINES_PER_STRETCH = 50_000


@dataclass(frozen=True)
class Address:
    """Selects a model by run, else version, else stage (Production if None), or as the latest in an experiment."""

    model_name: str | None = None
    model_version: int | None = None
    stage: str | None = None
    run_id: str | None = None
    experiment: str | None = None

    def columns(self) -> dict[str, Column]:
        return {
            name: F.lit(value).cast("int" if name == "model_version" else "string")
            for name, value in vars(self).items()
        }


@dataclass(frozen=True)
class Uploads:
    """File metadata and contents, both keyed by ``batch_id``.

    ``files`` has ``file_path``, ``received_at``, the model selector columns, ``header``, ``n_lines``, ``is_hidden``,
    and ``n_label_lines`` and ``label_checksum``, which are null without a label file. ``contents`` holds the raw text
    at its source granularity, and ``to_lines`` converts it to one row per line, preserving all other columns.
    """

    files: DataFrame
    contents: DataFrame
    dialect: Dialect = PLAIN
    to_lines: Callable[[DataFrame], DataFrame] = lambda lines: lines

    @classmethod
    def from_table(cls, batch_files: DataFrame, dialect: Dialect = PLAIN) -> Uploads:
        """Load uploads from a table with one file per row, stored as text in ``data_csv`` and ``label_csv``."""
        has_labels = F.col("label_csv").isNotNull()
        metadata = _split_texts(batch_files, dialect).withColumns(
            {
                "n_lines": _data_line_count("line"),
                "is_hidden": F.lit(False),
                "n_label_lines": F.when(has_labels, _data_line_count("label_line")),
                "label_checksum": F.when(has_labels, F.xxhash64("label_csv")),
            }
        )
        contents = batch_files.select("batch_id", "data_csv", "label_csv")
        return cls(
            metadata.select(*_FILE_COLUMNS),
            contents,
            dialect,
            partial(_explode_data_lines, dialect=dialect),
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        path: str,
        address: Address = Address(),
        label_path: str | None = None,
        dialect: Dialect = PLAIN,
    ) -> Uploads:
        """Load uploads from a CSV file or a directory of CSV files. Large files are read in splits.

        ``label_path`` is a single label file, or a directory of label files matched to data files by name. A file's
        ``batch_id`` is a hash of its path, its ordered lines, the model selector and the dialect, so only identical
        requests share an ID. Empty and blank files yield no lines. Neither do hidden files (names starting with a dot
        or an underscore), because Spark skips them.
        """
        files, lines = _read_numbered_lines(spark, path, address, dialect)
        files = files.withColumns(address.columns())
        if label_path is None:
            files = files.withColumns(
                dict.fromkeys(
                    ("n_label_lines", "label_checksum"), F.lit(None).cast("bigint")
                )
            )
            unlabeled = lines.withColumn("label_line", F.lit(None).cast("string"))
            return cls(files.select(*_FILE_COLUMNS), unlabeled, dialect)

        label_files, label_lines = _read_numbered_lines(
            spark, label_path, address, dialect
        )
        base_name = F.substring_index("file_path", "/", -1)
        checksum = F.col("batch_id").alias("label_checksum")
        label_files = label_files.where(~F.col("is_hidden")).select(
            base_name.alias("label_name"),
            checksum,
            F.col("n_lines").alias("n_label_lines"),
        )
        label_sample = label_files.take(2)
        is_single_pair = (
            len(label_sample) == 1
            and len(files.where(~F.col("is_hidden")).take(2)) == 1
        )
        join_key = F.lit(label_sample[0].label_name) if is_single_pair else base_name
        files = lookup_join(
            files.withColumn("label_name", join_key), label_files, "label_name"
        )
        aligned = files.where(F.col("n_lines") == F.col("n_label_lines")).select(
            "label_checksum", "batch_id"
        )
        labels = label_lines.select(
            checksum, "row_no", F.col("line").alias("label_line")
        )
        labels = lookup_join(labels, aligned, "label_checksum", "inner").drop(
            "label_checksum"
        )
        return cls(
            files.select(*_FILE_COLUMNS),
            lines.join(labels, ["batch_id", "row_no"], "left"),
            dialect,
        )

    @property
    def spark(self) -> SparkSession:
        return self.files.sparkSession

    @property
    def lines(self) -> DataFrame:
        """One row per data line, with ``batch_id``, ``row_no``, ``header``, ``line`` and ``label_line``.

        ``label_line`` is the label file's line at the same position, or null unless the data line counts match.
        """
        return self.to_lines(self.contents)

    def lines_with(self, file_attributes: DataFrame) -> DataFrame:
        """Return the lines inner-joined with ``file_attributes``. The join runs before the text is split into lines."""
        return self.to_lines(
            lookup_join(self.contents, file_attributes, "batch_id", "inner")
        )

    def addressed_to(self, address: Address) -> Uploads:
        """Return a copy with every file's model selector set to ``address``."""
        return replace(self, files=self.files.withColumns(address.columns()))

    def without(self, processed: DataFrame | None) -> Uploads:
        """Return the uploads whose ``batch_id`` is not in ``processed``."""
        if processed is None:
            return self
        ids = processed.select("batch_id")
        files, contents = (
            lookup_join(table, ids, "batch_id", "anti")
            for table in (self.files, self.contents)
        )
        return replace(self, files=files, contents=contents)


_FILE_COLUMNS = (
    "batch_id",
    "file_path",
    "received_at",
    *vars(Address()),
    "header",
    "n_lines",
    "is_hidden",
    "n_label_lines",
    "label_checksum",
)


def write_extended_csv(
    lines: DataFrame,
    extra_columns: dict[str, Column],
    path: str,
    dialect: Dialect = PLAIN,
) -> None:
    """Write data lines as CSV with a header: ``batch_id``, ``row_no``, all input columns, then ``extra_columns``.

    Uploads with the same header share a ``layout=`` partition, so the file count does not grow with the upload count.
    """
    n_shards = 1 + lines.count() // _LINES_PER_FILE
    header = dialect.record_of(F.col("header"))
    line = dialect.tidied(F.col("line"))
    records = lines.select(
        "batch_id",
        "row_no",
        F.concat_ws(
            ",", F.lit("batch_id,row_no"), header, F.lit(",".join(extra_columns))
        ).alias("heading"),
        F.concat_ws(",", "batch_id", "row_no", line, *extra_columns.values()).alias(
            "record"
        ),
        F.pmod(
            F.xxhash64("batch_id", F.floor(F.col("row_no") / _LINES_PER_STRETCH)),
            F.lit(n_shards),
        ).alias("shard"),
    ).withColumn("layout", F.md5("heading"))
    is_first_row = (
        F.row_number().over(
            Window.partitionBy("layout", "shard").orderBy("batch_id", "row_no")
        )
        == 1
    )
    text = F.when(is_first_row, F.concat_ws("\n", "heading", "record")).otherwise(
        F.col("record")
    )
    records.select("layout", "shard", text.alias("value")).write.partitionBy(
        "layout", "shard"
    ).text(path)


def _data_line_count(lines_col: str) -> Column:
    return F.greatest(F.size(lines_col) - 1, F.lit(0)).cast("bigint")


def _split_texts(texts: DataFrame, dialect: Dialect) -> DataFrame:
    lines = {
        "line": dialect.records(F.col("data_csv")),
        "label_line": dialect.records(F.col("label_csv")),
    }
    return texts.withColumns(lines).withColumn(
        "header", dialect.values(F.get("line", 0))
    )


def _explode_data_lines(texts: DataFrame, dialect: Dialect) -> DataFrame:
    passthrough_cols = texts.drop("data_csv", "label_csv").columns
    is_aligned = _data_line_count("line") == _data_line_count("label_line")
    labels = (
        F.when(is_aligned, F.col("label_line")).otherwise(F.array()).alias("label_line")
    )
    pairs = F.posexplode(F.arrays_zip("line", labels)).alias("row_no", "pair")
    lines = _split_texts(texts, dialect).select(*passthrough_cols, "header", pairs)
    return lines.where("row_no > 0").select(
        *passthrough_cols, "row_no", "header", "pair.*"
    )


def _read_numbered_lines(
    spark: SparkSession, path: str, address: Address, dialect: Dialect
) -> tuple[DataFrame, DataFrame]:
    """Return file metadata and data lines, numbered from their position in a split and the sizes of earlier splits."""
    input_files = list_input_files(spark, path)
    records = materialize(scan_records(spark, path, dialect))
    cumulative_window = Window.partitionBy("file").orderBy("split")
    splits = materialize(
        records.groupBy("file", "split")
        .agg(
            F.count("*").alias("n"),
            F.max("position").alias("end"),
            F.min_by("line", "position").alias("first_line"),
        )
        .select(
            "file",
            "split",
            dialect.values(F.first("first_line").over(cumulative_window)).alias(
                "header"
            ),
            (F.sum("n").over(cumulative_window) - 1 - F.col("end")).alias("offset"),
        )
    )
    row_no = (F.col("position") + F.col("offset")).alias("row_no")
    file_stats = (
        lookup_join(records, splits.drop("header"), ["file", "split"])
        .groupBy("file")
        .agg(
            F.max(row_no).alias("n_lines"),
            F.bit_xor(F.xxhash64(row_no, "line")).alias("checksum"),
        )
        .join(splits.select("file", "header").distinct(), "file")
    )
    files = materialize(
        input_files.join(file_stats, "file", "full")
        .fillna({"n_lines": 0, "is_hidden": False})
        .withColumn("file_path", F.coalesce("file_path", "file"))
        .withColumn(
            "batch_id",
            F.xxhash64(
                "file_path", "checksum", F.lit(repr(address)), F.lit(dialect.quote)
            ),
        )
    )
    with_offsets = lookup_join(
        records,
        splits.join(files.select("file", "batch_id"), "file"),
        ["file", "split"],
    )
    return files, with_offsets.select("batch_id", row_no, "header", "line").where(
        "row_no > 0"
    )
