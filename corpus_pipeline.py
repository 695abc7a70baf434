"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, pseudonymize and pack.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless of their names. Null
texts are treated as empty and stay null, null ids are treated like any other id, and empty input yields empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.functions.columns import column
from modelframes.llm.decontamination import without_quotations
from modelframes.llm.frames import stored
from modelframes.llm.near_duplicates import drop_near_duplicates
from modelframes.llm.pseudonyms import pseudonymize
from modelframes.llm.queries import (
    QUALITY_THRESHOLD,
    SECRET_CONF_KEY,
    get_pseudonym_secret,
    train_quality_model,
    read_corpus_table,
    build_training_pieces,
)
from modelframes.session import build_session
from modelframes.sources.files import read_json_document
from modelframes.sources.output import OutputFolder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop documents scoring below the threshold."""
    model = train_quality_model(spark, sf_dir)
    return _apply_text_step(
        docs,
        lambda texts: model.transform(texts).where(F.col("score") >= QUALITY_THRESHOLD),
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages matching benchmark items. Drop documents that mostly match, or still match after removal."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_text_step(docs, lambda texts: without_quotations(texts, benchmark_df))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with format-preserving pseudonyms."""
    return _apply_text_step(
        docs, lambda texts: pseudonymize(texts, get_pseudonym_secret(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a position in a 4,096-token sequence."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_filter", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_passages),
    ("pii_pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but commit each stage to ``output`` so that a rerun resumes after the last completed stage.

    Each commit contains the stage's table and a ``summary.json`` with input and output row counts. An output directory
    is tied to one input directory, whose tables must not change until the run completes.
    """
    folder = OutputFolder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    if any(
        read_json_document(spark, path)["input"] != sf_dir
        for path in folder.paths("summary.json")
    ):
        raise ValueError(f"{output} holds the stages of another input.")
    for name, stage in STAGES:
        if not folder.paths(name):
            with folder.commit() as commit:
                stage_df = commit.table(name, stage(spark, docs, sf_dir))
                counts = {"rows_in": docs.count(), "rows_out": stage_df.count()}
                commit.document(
                    "summary.json", {"input": sf_dir, "stage": name, **counts}
                )
        docs = folder.latest(name)
    return docs


def _apply_text_step(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` to filter rows or edit ``text``, preserving other columns. Update ``n_chars`` for edited rows."""
    result = step(
        docs.select("text", F.struct(*map(column, docs.columns)).alias("row"))
    )
    columns = {name: F.col("row")[name] for name in docs.columns}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("text") != columns["text"], length).otherwise(
            columns["n_chars"]
        )
    columns["text"] = F.col("text")
    return result.select(*[value.alias(name) for name, value in columns.items()])


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' results; a rerun resumes there",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    if not spark.conf.get(SECRET_CONF_KEY, None):
        parser.error(f"Set {SECRET_CONF_KEY} to a secret of your own.")
    run_with_checkpoints(spark, args.input, args.output)


if __name__ == "__main__":
    main()
