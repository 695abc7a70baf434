from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from modelframes.llm import queries
from modelframes.llm.frames import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_token_ids,
    add_conflicting_columns,
    replace_random_words,
)
from tests.llm.test_near_duplicates import brute_force_cluster_ids
from tests.llm.test_packing import group_by_sequence
from tests.support import assert_matches_sql, assert_same_rows, records, collect_tuples

QUERIES = (
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.balanced_shards,
    queries.duplicate_classes,
    queries.stored_tokens,
    queries.pseudonymized_texts,
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.source_mix,
)


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="module")
def labels(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_repeated_passages_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir),
        queries.REPEATED_PASSAGES_SQL,
        data_dir,
    )


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir),
        queries.BENCHMARK_OVERLAP_SQL,
        data_dir,
    )


def test_duplicate_classes_match_brute_force(spark, data_dir, texts):
    ids = list(texts)
    expected = [
        (doc_id, ids[min_index])
        for doc_id, min_index in zip(ids, brute_force_cluster_ids(list(texts.values())))
    ]
    assert collect_tuples(queries.duplicate_classes(spark, data_dir)) == expected


def test_packed_pieces_use_near_optimal_sequence_count(spark, data_dir, texts):
    pieces = records(queries.packed_pieces(spark, data_dir))
    ids = {
        doc_id: reference_token_ids("word_bpe_49k.json", text, 1)
        for doc_id, text in texts.items()
    }
    assert all(
        row["ids_crc32"] == checksum(ids[row["doc_id"]][row["start"] :][:4096])
        for row in pieces
    )
    assert sum(row["length"] for row in pieces) == (
        n_tokens := sum(map(len, ids.values()))
    )
    assert len(group_by_sequence(pieces, 4096)) <= math.ceil(n_tokens / 4096) + 1


def test_stored_tokens_are_contiguous_in_doc_id_order(spark, data_dir, texts):
    ids = [reference_token_ids("byte_bpe_50k.json", text, 0) for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert collect_tuples(queries.stored_tokens(spark, data_dir)) == list(expected)


def test_balanced_shards_have_contiguous_slots_and_similar_sizes(
    spark, data_dir, texts
):
    rows = records(queries.balanced_shards(spark, data_dir), "doc_id")
    shard_sizes = Counter()
    row_counts = Counter()
    for row, text in zip(rows, texts.values(), strict=True):
        assert (row["size"], row["text_crc32"]) == (
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
        )
        assert (row["slot"], row["law"], row["grown_shard"]) == (
            row_counts[row["shard"]],
            "bytes",
            None,
        )
        shard_sizes[row["shard"]] += row["size"]
        row_counts[row["shard"]] += 1
    distinct_counts = Counter(
        shard for _, shard in {(texts[row["doc_id"]], row["shard"]) for row in rows}
    )
    assert distinct_counts.total() == len(set(texts.values())) and set(
        distinct_counts
    ) == set(range(40))
    assert max(
        size for shard, size in shard_sizes.items() if distinct_counts[shard] > 1
    ) < 1.05 * min(shard_sizes.values())


@pytest.mark.parametrize(
    "query, label, modulus, remainder, threshold",
    [
        (queries.toxicity_scores, "toxic", 4, 2, 0.3),
        (queries.quality_scores, "quality", 3, 1, 0.5),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, data_dir, query, label, modulus, remainder, threshold
):
    large_data_dir = data_dir.replace("sf0.001", "sf0.1")
    scores = {row["doc_id"]: row for row in records(query(spark, large_data_dir))}
    for doc_id, row in scores.items():
        assert row["held_out"] == (
            zlib.crc32(str(doc_id).encode()) % modulus == remainder
        )
        assert row["predicted"] == (row["score"] >= threshold)
    ground_truth = [
        row
        for row in pq.read_table(f"{large_data_dir}/labels.parquet").to_pylist()
        if scores[row["doc_id"]]["held_out"]
    ]
    for label_value in (0, 1):
        assert (
            np.mean(
                [
                    scores[row["doc_id"]]["predicted"] == label_value
                    for row in ground_truth
                    if row[label] == label_value
                ]
            )
            > 0.93
        )


def test_pseudonymization_replaces_emails_and_preserves_texts_without_digits(
    spark, data_dir, texts
):
    rows = records(queries.pseudonymized_texts(spark, data_dir), "doc_id")
    assert sum(row["n_replaced"] for row in rows) > 0
    for row, text in zip(rows, texts.values(), strict=True):
        assert not any("@" in word and word in row["text"] for word in text.split())
        assert (row["text"] == text) == (row["n_replaced"] == 0)
        assert row["text"] == text or any(map(str.isdigit, text)) or "AKIA" in text


def test_stages_affect_targeted_documents_handle_edge_cases_and_preserve_columns(
    spark, data_dir, texts, labels
):
    quality_texts = [
        text
        for i, text in texts.items()
        if labels.get(i, {}).get("quality") and len(text) > 2000
    ]
    first, second, third = [
        text for text in dict.fromkeys(quality_texts) if not any(map(str.isdigit, text))
    ][:3]
    benchmark_text = pq.read_table(f"{data_dir}/benchmark.parquet")["text"][0].as_py()
    # The junk text and the email address are synthetic test data.
    cases = {
        1: first,
        2: " ".join(word + "###" for word in first.split()),
        3: replace_random_words(random.Random(18), first, 2),
        4: f"{second} {benchmark_text}",
        5: f"{third} jo@example.com",
    }
    docs = add_conflicting_columns(
        make_documents_df(spark, [*cases.items(), *EDGE_CASE_ROWS])
    ).withColumn("n_chars", F.length("text"))
    schema, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
        rows = records(docs)
        assert docs.dtypes == schema and {
            row["score"] + row["n_hit"] for row in rows
        } == {"own scoreown n_hit"}
        assert all(
            row["n_chars"] == len(row["text"])
            for row in rows
            if row["text"] is not None
        )
        stage_outputs.append(
            {row["doc_id"]: row["text"] for row in rows if row["doc_id"] in cases}
        )

    assert [sorted(texts_by_id) for texts_by_id in stage_outputs] == [
        [1, 3, 4, 5],
        [1, 4, 5],
        [1, 4, 5],
        [1, 4, 5],
    ]
    assert benchmark_text in stage_outputs[1][4] and stage_outputs[2][4].rstrip(
        " ."
    ) == second.rstrip(" .")
    assert (
        stage_outputs[2][5] == cases[5] != stage_outputs[3][5]
        and stage_outputs[3][1] == first
    )
    pieces = records(corpus_pipeline.pack_sequences(spark, docs, data_dir))
    assert {piece["doc_id"] for piece in pieces} == {row["doc_id"] for row in rows}


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_queries_return_one_row_per_document_for_empty_and_edge_case_input(
    spark, output, rows
):
    docs = add_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "source", F.left("text", F.lit(1))
    )
    extra_columns = {
        "quality": F.pmod(F.length("text"), 2),
        "toxic": F.pmod("doc_id", 2),
        "item_id": F.col("doc_id"),
    }
    for name in ("documents", "labels", "benchmark"):
        docs.withColumns(extra_columns).write.parquet(f"{output}/{name}.parquet")
    for query in QUERIES:
        assert Counter(
            row["doc_id"] for row in records(query(spark, output))
        ) == Counter(row[0] for row in rows)
    assert corpus_pipeline.run(spark, output).count() <= len(rows)


@pytest.mark.parametrize(
    "query, label, modulus, remainder",
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, output, query, label, modulus, remainder
):
    flipped_label = F.expr(
        f"if(crc32(string(doc_id)) % {modulus} = {remainder}, 1 - {label}, {label})"
    )
    labels_df, docs = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("labels", "documents")
    )
    labels_df.withColumn(label, flipped_label).write.parquet(f"{output}/labels.parquet")
    docs.write.parquet(f"{output}/documents.parquet")
    assert_same_rows(
        collect_tuples(query(spark, output)),
        collect_tuples(query(spark, data_dir)),
        tolerance=1e-6,
    )
