"""List CSV files and read their records by input split, including multiline records that cross split boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from modelframes.functions.dialects import Dialect, without_return
from modelframes.operators.relational import lookup_join
from modelframes.session import materialize, create_local_df, union_all
from modelframes.sources.files import resolve_hadoop_path

# A record that extends more than this many bytes past its starting split is assumed to have an unclosed quote. It is
# left as one fragment per split, and the fragments are quarantined like any other malformed record.
_LONGEST_OVERHANG_BYTES = 64 << 20
_SPLIT_KEY = ["file", "split"]


def list_input_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``file_path``, ``received_at`` and ``is_hidden`` for each file at a path, directory or glob.

    Tasks read the file metadata without opening the files. Empty and hidden files, which Spark skips, are added by
    path and have a null ``received_at``. The ``_SUCCESS`` marker is excluded.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.globStatus(hadoop_path):
        raise FileNotFoundError(f"Nothing is at {path}.")
    scan = spark.read.format("binaryFile").load(path)
    metadata_cols = F.col("_metadata.file_path"), F.col("modificationTime").alias(
        "received_at"
    )
    listed_files = materialize(scan.select(*metadata_cols))

    parent_dir, _, name = path.rstrip("/").rpartition("/")
    patterns = [
        f"{path}/[._]*",
        *([f"{parent_dir or '.'}/[._]{name}"] if name.startswith("*") else []),
    ]
    matches = [
        file_system.globStatus(resolve_hadoop_path(spark, pattern)[1]) or ()
        for pattern in patterns
    ]
    matches += (
        [file_system.globStatus(hadoop_path)] if name.startswith((".", "_")) else []
    )
    hidden_uris = [
        status.getPath().toUri().toString()
        for statuses in matches
        for status in statuses
        if status.isFile()
    ]
    listings = [
        listed_files,
        create_local_df(
            spark, [{"file_path": uri} for uri in hidden_uris], "file_path string"
        ),
    ]

    visible_uris = scan._jdf.inputFiles()
    if len(visible_uris) > listed_files.count():
        joined_uris = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils").join(
            "\n", visible_uris
        )
        uris_df = spark.createDataFrame([(joined_uris,)], "joined string")
        all_paths = uris_df.select(
            F.explode(F.split("joined", "\n")).alias("file_path")
        )
        is_listed = _normalize_file_uri(all_paths["file_path"]) == _normalize_file_uri(
            listed_files["file_path"]
        )
        listings.append(all_paths.join(listed_files, is_listed, "anti"))

    base_name = F.substring_index("file_path", "/", -1)
    all_files = union_all(listings).where(base_name != "_SUCCESS")
    return all_files.withColumns(
        {
            "file": _normalize_file_uri(F.col("file_path")),
            "is_hidden": base_name.rlike("^[._]"),
        }
    )


def scan_records(spark: SparkSession, path: str, dialect: Dialect) -> DataFrame:
    """Return each non-blank record as ``line``, with the ``file`` and ``split`` in which it starts.

    ``position`` is consecutive within a split. Lines are shuffled only if the input contains a multiline
    record.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        _normalize_file_uri(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )
    if (
        dialect.quote
        and not lines.where(dialect.ends_within_quotes(F.col("line"))).isEmpty()
    ):
        records = _joined_lines(
            lines.withColumn("position", F.monotonically_increasing_id()), dialect
        )
        return records.withColumn("line", without_return(F.col("line")))
    non_blank = lines.withColumn("line", without_return(F.col("line"))).where(
        F.trim("line") != ""
    )
    return non_blank.withColumn("position", F.monotonically_increasing_id())


def _joined_lines(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Reassemble multiline records by appending each line that starts inside quotes to the previous line.

    The quote state at the start of a split is unknown, so each line is parsed from both possible states. The resulting
    transitions are composed within each split, then across the splits of each file. This partitions the work by split,
    with only per-split summaries partitioned by file.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("position")
    file_window = Window.partitionBy("file").orderBy("split")
    line = F.col("line")
    line_variants = {
        "from_outside": line,
        "from_inside": F.concat(F.lit(dialect.quote), line),
    }
    end_states = {
        name: dialect.ends_within_quotes(text) for name, text in line_variants.items()
    }
    line_states = materialize(
        _compose_state_transitions(lines.withColumns(end_states), split_window)
    )
    split_states = line_states.groupBy(_SPLIT_KEY).agg(
        *[F.max_by(name, "position").alias(name) for name in end_states]
    )
    begins_inside = (
        F.lag("from_outside", default=False).over(file_window).alias("begins_inside")
    )
    resolved = lookup_join(
        line_states,
        _compose_state_transitions(split_states, file_window).select(
            *_SPLIT_KEY, begins_inside
        ),
        _SPLIT_KEY,
    )

    ends_inside = F.when(F.col("begins_inside"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    flagged = resolved.withColumn(
        "continues", F.coalesce(F.lag(ends_inside).over(split_window), "begins_inside")
    )
    record_lines = flagged.where(
        F.col("continues") | (F.trim(without_return(line)) != "")
    )
    numbered = record_lines.withColumn(
        "record", F.count_if(~F.col("continues")).over(split_window)
    )
    fragments = materialize(
        numbered.groupBy(*_SPLIT_KEY, "record").agg(_concat_lines_in_order("position"))
    )

    # Record 0 of a split is a middle or final fragment of the last record that started in an earlier split.
    last_record_key = F.max(
        F.when(F.col("record") > 0, F.struct("split", "record"))
    ).alias("last_begun")
    continuation_bytes = F.sum(
        F.when(F.col("record") == 0, F.octet_length(line))
    ).alias("overhang")
    parent_key = F.max("last_begun").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    parent_lookup = (
        fragments.groupBy(_SPLIT_KEY)
        .agg(last_record_key, continuation_bytes)
        .withColumn("owner", parent_key)
        .withColumn(
            "overhang", F.sum("overhang").over(Window.partitionBy("file", "owner"))
        )
        .where(F.col("overhang") <= _LONGEST_OVERHANG_BYTES)
        .select(*_SPLIT_KEY, F.lit(0).cast("bigint").alias("record"), "owner")
    )
    with_parent = lookup_join(fragments, parent_lookup, [*_SPLIT_KEY, "record"])
    records = with_parent.groupBy(
        "file", F.coalesce("owner", F.struct("split", "record")).alias("at")
    ).agg(_concat_lines_in_order("split"))
    return records.select(
        "file", "at.split", F.col("at.record").alias("position"), "line"
    )


def _compose_state_transitions(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each step's two end states with the cumulative result of all steps up to and including it.

    A step preserves the quote state, toggles it, or resets it to a fixed value, so only toggles since the last reset
    matter.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    with_parity = steps.withColumn(
        "is_flipped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    reset_state = F.when(
        from_outside == from_inside, from_outside != F.col("is_flipped")
    )
    with_last_reset = with_parity.withColumn(
        "settled", F.last(reset_state, ignorenulls=True).over(window)
    )
    start_states = {"from_outside": False, "from_inside": True}
    end_states = {
        name: F.coalesce("settled", F.lit(start)) != F.col("is_flipped")
        for name, start in start_states.items()
    }
    return with_last_reset.withColumns(end_states).drop("is_flipped", "settled")


def _concat_lines_in_order(order: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, "line")))["line"], "\n"
    ).alias("line")


def _normalize_file_uri(uri: Column) -> Column:
    """Strip the URI scheme and authority, which Spark and Hadoop format differently."""
    return F.regexp_replace(uri, "^[^/]*(//[^/]*)?", "")
