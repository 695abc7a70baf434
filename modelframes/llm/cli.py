"""CLI for the text operators. Each command reads Parquet, usually ``doc_id`` and ``text``, and writes to a new path."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelframes.cli.arguments import CommandRegistry, key_and_value, option
from modelframes.llm import pseudonyms
from modelframes.llm.decontamination import without_quotations
from modelframes.llm.filter_audit import audit_filters
from modelframes.llm.filter_rules import (
    RULES,
    FilterThresholds,
    evaluate_filter_rules,
    add_label_flags,
)
from modelframes.llm.fingerprints import fingerprint_texts
from modelframes.llm.hard_negatives import MiningConfig, mine_hard_negatives
from modelframes.llm.mixing import MixConfig, apply_mix_plan, plan_mix
from modelframes.llm.model_files import load_text_model, save_text_model
from modelframes.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from modelframes.llm.packing import Packing, assemble_sequences, pack_documents
from modelframes.llm.quality import fit_quality_model
from modelframes.llm.queries import SECRET_CONF_KEY
from modelframes.llm.repeats import remove_repeated_passages
from modelframes.llm.sharding import write_shards
from modelframes.llm.token_store import write_token_store
from modelframes.llm.toxicity import TrainingConfig, fit_toxicity_model
from modelframes.session import build_session, create_local_df

commands = CommandRegistry()

_PATH_OPTIONS = (
    option("--input", "Parquet table of documents", required=True),
    option("--output", "where to write; it must not exist yet", required=True),
)
_LABELS_OPTION = option(
    "--labels", "Parquet table of doc_id and a label of 0 or 1", required=True
)
_SIMILARITY_OPTIONS = (
    option(
        "--threshold",
        "weighted Jaccard similarity that links two texts",
        type=float,
        default=SimilarityConfig.threshold,
    ),
    option(
        "--shingle-words",
        "words in a shingle",
        type=int,
        default=SimilarityConfig.shingle_words,
    ),
)
_TOKENIZER_OPTIONS = (
    option("--tokenizer", "vocabulary file of the tokenizers library", required=True),
    option("--end-id", "token id that ends a document", type=int, required=True),
)


@commands.taking(
    *_PATH_OPTIONS,
    _LABELS_OPTION,
    option("--label", "column that marks good documents", default="quality"),
)
def train_quality(docs: DataFrame, args: Namespace) -> None:
    """Fit the quality classifier and save it."""
    spark = docs.sparkSession
    save_text_model(
        spark,
        fit_quality_model(docs, spark.read.parquet(args.labels), args.label),
        args.output,
    )


@commands.taking(
    *_PATH_OPTIONS,
    _LABELS_OPTION,
    option("--label", "column that marks toxic documents", default="toxic"),
    option(
        "--max-per-class",
        "labeled documents of each class to fit on",
        type=int,
        default=TrainingConfig.max_per_class,
    ),
)
def train_toxicity(docs: DataFrame, args: Namespace) -> None:
    """Fit the toxicity classifier and save it."""
    spark = docs.sparkSession
    config = TrainingConfig(args.max_per_class)
    save_text_model(
        spark,
        fit_toxicity_model(docs, spark.read.parquet(args.labels), args.label, config),
        args.output,
    )


@commands.taking(
    *_PATH_OPTIONS,
    option("--model", "file of a saved classifier", required=True),
    option("--column", "name of the new column", default="score"),
    option("--at-least", "drop documents with a lower score", type=float, default=0.0),
    option("--at-most", "drop documents with a higher score", type=float, default=1.0),
)
def score(docs: DataFrame, args: Namespace) -> None:
    """Score documents with a saved classifier and keep those within the score range."""
    model = load_text_model(docs.sparkSession, args.model)
    scored = model.transform(docs, score_col=args.column)
    scored.where(F.col(args.column).between(args.at_least, args.at_most)).write.parquet(
        args.output
    )


@commands.taking(*_PATH_OPTIONS, *_SIMILARITY_OPTIONS)
def find_duplicates(docs: DataFrame, args: Namespace) -> None:
    """Assign each document to a cluster of exact and near duplicates."""
    cluster_near_duplicates(
        docs, SimilarityConfig(args.threshold, args.shingle_words)
    ).write.parquet(args.output)


@commands.taking(*_PATH_OPTIONS, *_SIMILARITY_OPTIONS)
def drop_duplicates(docs: DataFrame, args: Namespace) -> None:
    """Keep one document per cluster of exact and near duplicates."""
    drop_near_duplicates(
        docs, SimilarityConfig(args.threshold, args.shingle_words)
    ).write.parquet(args.output)


@commands.taking(
    *_PATH_OPTIONS,
    option("--words", "shortest passage that counts as a repeat", type=int, default=20),
)
def remove_repeats(docs: DataFrame, args: Namespace) -> None:
    """Remove passages that already appear earlier in the corpus."""
    remove_repeated_passages(docs, args.words).write.parquet(args.output)


@commands.taking(
    *_PATH_OPTIONS,
    option("--benchmark", "Parquet table of item_id and text", required=True),
    option("--words", "shortest quotation that is cut", type=int, default=10),
    option(
        "--max-coverage",
        "share of quoted words beyond which a document is dropped",
        type=float,
        default=0.5,
    ),
)
def decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Remove passages that match benchmark items, and drop heavily contaminated documents."""
    items = docs.sparkSession.read.parquet(args.benchmark)
    without_quotations(docs, items, args.words, args.max_coverage).write.parquet(
        args.output
    )


@commands.taking(
    *_PATH_OPTIONS, option("--undo", "restore the original values", action="store_true")
)
def pseudonymize(docs: DataFrame, args: Namespace) -> None:
    """Replace personal data with pseudonyms keyed by the secret in the session config."""
    secret = docs.sparkSession.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        raise ValueError(f"Set {SECRET_CONF_KEY} to a secret of your own.")
    transform = pseudonyms.restore if args.undo else pseudonyms.pseudonymize
    transform(docs, secret.encode()).write.parquet(args.output)


@commands.taking(
    *_PATH_OPTIONS,
    option("--samples", "weighted samples in a fingerprint", type=int, default=64),
)
def fingerprint(docs: DataFrame, args: Namespace) -> None:
    """Compute a fingerprint of each document's term counts."""
    fingerprint_texts(docs, n_samples=args.samples).write.parquet(args.output)


@commands.taking(
    *_PATH_OPTIONS,
    option("--shards", "how many shards to write", type=int, required=True),
)
def shard(docs: DataFrame, args: Namespace) -> None:
    """Write the documents to shards of roughly equal byte size, co-locating identical texts."""
    write_shards(docs, args.output, args.shards)


@commands.taking(
    *_PATH_OPTIONS,
    *_TOKENIZER_OPTIONS,
    option("--capacity", "tokens in a sequence", type=int, default=Packing.capacity),
)
def pack(docs: DataFrame, args: Namespace) -> None:
    """Tokenize the documents and pack them into training sequences."""
    chunks = pack_documents(docs, args.tokenizer, args.end_id, Packing(args.capacity))
    assemble_sequences(chunks).write.parquet(args.output)


@commands.taking(*_PATH_OPTIONS, *_TOKENIZER_OPTIONS)
def store_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write the documents' token ids as indexed ORC, sorted by ascending document id."""
    write_token_store(docs, args.output, args.tokenizer, args.end_id)


@commands.taking(
    *_PATH_OPTIONS,
    option(
        "--weights",
        "SOURCE=WEIGHT; other sources are left out",
        nargs="+",
        type=key_and_value,
        required=True,
    ),
    option(
        "--volume",
        "words of the mix, as a multiple of the corpus's",
        type=float,
        default=MixConfig.volume,
    ),
    option(
        "--max-epochs",
        "how often a source may be repeated",
        type=float,
        default=MixConfig.max_epochs,
    ),
    option(
        "--seed",
        "chooses the documents that are rounded up",
        type=int,
        default=MixConfig.seed,
    ),
)
def mix(docs: DataFrame, args: Namespace) -> None:
    """Upsample and downsample documents so that each value of the source column gets its target share of words."""
    weight_rows = [
        {"source": source, "weight": float(weight)} for source, weight in args.weights
    ]
    weights = create_local_df(
        docs.sparkSession, weight_rows, "source string, weight double"
    )
    plan = plan_mix(docs, weights, MixConfig(args.volume, args.max_epochs, args.seed))
    apply_mix_plan(docs, plan).write.parquet(args.output)


@commands.taking(
    *_PATH_OPTIONS,
    option("--by", "SQL expression for the parts that are audited apart", default="''"),
    option(
        "--labels",
        "Parquet table of doc_id and labels of 0 or 1, whose losses are counted",
    ),
    option(
        "--min-words",
        "fewest words of a text",
        type=int,
        default=FilterThresholds.min_words,
    ),
    option(
        "--min-distinct",
        "least percent of distinct words",
        type=int,
        default=FilterThresholds.min_distinct_percent,
    ),
    option(
        "--max-capitals",
        "most percent of capital letters",
        type=int,
        default=FilterThresholds.max_capital_percent,
    ),
    option(
        "--symbols",
        "regular expression that must not occur",
        default=FilterThresholds.symbols,
    ),
)
def audit(docs: DataFrame, args: Namespace) -> None:
    """Count the documents removed by the length, repetition, uppercase, symbol and duplicate filters in every order."""
    thresholds = FilterThresholds(
        args.min_words, args.min_distinct, args.max_capitals, args.symbols
    )
    flagged, label_cols = evaluate_filter_rules(docs, F.expr(args.by), thresholds), []
    if args.labels:
        labels = docs.sparkSession.read.parquet(args.labels)
        label_cols = labels.drop("doc_id").columns
        flagged = add_label_flags(flagged, labels, *label_cols)
    loss_metrics = {f"{name}_lost": flagged[name] for name in label_cols}
    audit_filters(
        flagged, {name: F.col(name) for name in RULES}, F.col("part"), loss_metrics
    ).write.parquet(args.output)


@commands.taking(
    option("--input", "Parquet table of vec_id, embedding and label", required=True),
    _PATH_OPTIONS[1],
    option("--anchors", "SQL condition for the rows to mine for", required=True),
    option(
        "--positives",
        "positives per anchor",
        type=int,
        default=MiningConfig.n_positives,
    ),
    option(
        "--negatives",
        "negatives per positive",
        type=int,
        default=MiningConfig.n_negatives,
    ),
    option(
        "--min-percent",
        "lowest score of a negative, against its positive",
        type=int,
        default=MiningConfig.min_percent,
    ),
    option(
        "--max-percent",
        "highest such score",
        type=int,
        default=MiningConfig.max_percent,
    ),
)
def mine_negatives(vectors: DataFrame, args: Namespace) -> None:
    """Write (anchor, positive, hard negative) triplets."""
    config = MiningConfig(
        args.positives, args.negatives, args.min_percent, args.max_percent
    )
    mine_hard_negatives(vectors, F.expr(args.anchors), config).write.parquet(
        args.output
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "modelframes.llm", description="Prepare text for training language models."
    )
    commands.add_to(
        parser.add_subparsers(title="commands", metavar="COMMAND", required=True)
    )
    args = parser.parse_args(argv)
    args.job(build_session().read.parquet(args.input), args)
