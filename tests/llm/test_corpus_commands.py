"""Tests for the corpus CLI commands on a small synthetic corpus, and for resuming the pipeline."""

from __future__ import annotations

import random
import shlex

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from modelframes.llm import cli
from modelframes.llm.queries import SECRET_CONF_KEY
from modelframes.llm.token_store import read_token_store
from modelframes.llm.tokens import tokenizer_path
from modelframes.sources.files import read_json_document
from modelframes.sources.output import OutputFolder
from tests.llm.corpus import make_documents_df, reference_token_ids, generate_prose
from tests.support import crash_before_commit, collect_tuples

VOCABULARY = "byte_bpe_50k.json"
CLEAN_TEXTS = [generate_prose(random.Random(seed), 60 + seed) for seed in range(30)]
# The email address and the toxic junk text are synthetic test data.
TEXTS = [
    *CLEAN_TEXTS,
    CLEAN_TEXTS[0],
    "write to jo@example.com",
    *(f"BLOCKHEAD### {n} " * 30 for n in range(100, 115)),
]
JUNK_IDS = range(32, len(TEXTS))


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = make_documents_df(spark, enumerate(TEXTS), n_partitions=1)
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    label_exprs = (
        f"int(doc_id < {JUNK_IDS[0]}) AS quality",
        f"int(doc_id >= {JUNK_IDS[0]}) AS toxic",
    )
    docs.selectExpr("doc_id", *label_exprs).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    docs.where("doc_id = 5").toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


@pytest.fixture
def run(spark, home, output):
    def run_command(
        command_line: str,
        source: str = f"{home}/documents.parquet",
        target: str = output,
    ) -> str:
        cli.main(shlex.split(f"{command_line} --input {source} --output {target}"))
        return target

    return run_command


@pytest.mark.parametrize(
    "command, limit",
    [("train-quality", "--at-least 0.5"), ("train-toxicity", "--at-most 0.3")],
)
def test_saved_classifier_filters_corpus(spark, home, output, run, command, limit):
    model_path = run(
        f"{command} --labels {home}/labels.parquet", target=f"{output}.json"
    )
    filtered_df = spark.read.parquet(run(f"score --model {model_path} {limit}"))
    assert collect_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(JUNK_IDS[0])
    ]


@pytest.mark.parametrize(
    "line, condition, missing",
    [
        ("drop-duplicates", "true", {30}),
        ("find-duplicates", "class_id = doc_id", {30}),
        ("remove-repeats", "n_removed = 0", {30, *JUNK_IDS}),
        ("decontaminate --benchmark {home}/benchmark.parquet", "true", {5}),
        ("fingerprint --samples 8", "length(fingerprint) = 32", set()),
        ("shard --shards 3", "shard < 3", set()),
    ],
)
def test_command_affects_only_targeted_documents(
    spark, home, run, line, condition, missing
):
    result_df = spark.read.parquet(run(line.format(home=home))).where(condition)
    assert collect_tuples(result_df, "doc_id") == [
        (doc_id,) for doc_id in range(len(TEXTS)) if doc_id not in missing
    ]


def test_pack_and_store_tokens_preserve_all_tokens(spark, output, run):
    options = f"--tokenizer {tokenizer_path(VOCABULARY)} --end-id 0"
    expected = [reference_token_ids(VOCABULARY, text, 0) for text in TEXTS]
    assert collect_tuples(
        read_token_store(spark, run(f"store-tokens {options}")), "doc_id", "ids"
    ) == list(enumerate(expected))
    sequences_df = spark.read.parquet(
        run(f"pack {options} --capacity 512", target=f"{output}-packed")
    )
    lengths = [length for (length,) in collect_tuples(sequences_df, "length")]
    assert sum(lengths) == sum(map(len, expected)) and max(lengths) <= 512


def test_pseudonymize_requires_secret_round_trips_and_does_not_overwrite(
    spark, output, run, request
):
    with pytest.raises(ValueError, match="secret of your own"):
        run("pseudonymize")
    spark.conf.set(SECRET_CONF_KEY, "made up for the test")
    request.addfinalizer(lambda: spark.conf.unset(SECRET_CONF_KEY))
    assert (
        spark.read.parquet(run("pseudonymize"))
        .where("contains(text, 'jo@example')")
        .isEmpty()
    )
    restored_df = spark.read.parquet(
        run("pseudonymize --undo", source=output, target=f"{output}-restored")
    )
    assert collect_tuples(restored_df, "doc_id", "text") == list(enumerate(TEXTS))
    with pytest.raises(AnalysisException, match="already exists"):
        run("pseudonymize")


def test_pipeline_resumes_after_last_committed_stage(
    spark, home, output, data_dir, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            return docs.where(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_drop_stage, range(3))))
    with crash_before_commit(successful_commits=1):
        corpus_pipeline.run_with_checkpoints(spark, home, output)
    assert (
        corpus_pipeline.run_with_checkpoints(spark, home, output).count()
        == len(TEXTS) - 3
    )
    assert started_stages == [0, 1, 1, 2]
    summaries = [
        read_json_document(spark, path)
        for path in OutputFolder(spark, output).paths("summary.json")
    ]
    assert [summary["rows_in"] - summary["rows_out"] for summary in summaries] == [
        1,
        1,
        1,
    ]
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output)


def test_mix_audit_and_mine_negatives_commands(spark, home, run, tmp_path):
    docs, input_path = spark.read.parquet(f"{home}/documents.parquet"), str(
        tmp_path / "richer"
    )
    extra_columns = (
        "string(doc_id % 2) AS source",
        "doc_id % 2 AS label",
        "array(doc_id / 10) AS embedding",
    )
    docs.selectExpr("*", *extra_columns).write.parquet(input_path)

    def run_and_read(command_line: str):
        return spark.read.parquet(
            run(command_line, input_path, str(tmp_path / command_line.split()[0]))
        )

    mixed_df = run_and_read("mix --weights 1=1 --volume 5")
    assert collect_tuples(mixed_df, "doc_id", "copy_no") == [
        (doc_id, copy_no) for doc_id in range(1, len(TEXTS), 2) for copy_no in (0, 1)
    ]
    audit_df = run_and_read(f"audit --labels {home}/labels.parquet").where(
        "step = 1 AND filter = 'has_symbols'"
    )
    assert set(collect_tuples(audit_df, "removed", "quality_lost", "toxic_lost")) == {
        (len(JUNK_IDS), 0, len(JUNK_IDS))
    }
    spark.read.parquet(input_path).withColumnRenamed("doc_id", "vec_id").write.parquet(
        input_path := f"{input_path}-vectors"
    )
    triplets_df = run_and_read(
        "mine-negatives --anchors 'vec_id = 10' --positives 1 --negatives 2"
    )
    assert collect_tuples(triplets_df, "positive_id", "rank", "negative_id") == [
        (46, 1, 41),
        (46, 2, 39),
    ]


def test_pipeline_command_requires_secret(spark, home, output, monkeypatch, capsys):
    spark.conf.unset(SECRET_CONF_KEY)
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", "--input", home, "--output", output]
    )
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
    assert SECRET_CONF_KEY in capsys.readouterr().err
