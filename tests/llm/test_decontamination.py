from __future__ import annotations

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelframes.llm.decontamination import (
    SHARD_BYTES,
    find_contamination,
    remove_contamination,
    without_quotations,
)
from modelframes.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Document,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, records, collect_tuples


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def benchmark(spark, items: list[Document]):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(
    text: str | None, items: list[Document], width: int
) -> tuple[int, list[int], list[str]]:
    words = split_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        length = min(width, len(item_words))
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
            if item_words
        }
        for start in range(len(words) - length + 1):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=25))
def test_suffix_automaton_finds_longest_match_at_each_position(sequences, text):
    def longest_match_length(end: int) -> int:
        return max(
            (
                end - start
                for start in range(end)
                if any(text[start:end] in s for s in sequences)
            ),
            default=0,
        )

    automaton = SuffixAutomaton(sequences)
    expected = [
        (end, longest_match_length(end))
        for end in range(1, len(text) + 1)
        if longest_match_length(end)
    ]
    assert [match[:2] for match in automaton.matches(text, 1)] == expected
    assert len(automaton.links) <= 2 * sum(map(len, sequences)) + 1


@pytest.mark.parametrize(
    "shard_bytes", [SHARD_BYTES, 300], ids=["one shard", "several shards"]
)
def test_find_contamination_matches_brute_force(spark, shard_bytes):
    rng = random.Random(10)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbcéÉ") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(3, 25))) for item_id in range(20)]
    items += [
        items[0],
        (3, "a second text"),
        (None, "without an id"),
        (30, None),
        (31, "?!"),
        (32, items[1][1]),
    ]
    rows = [(doc_id, generate_text(rng.randint(0, 120))) for doc_id in range(150)]
    rows += [*EDGE_CASE_ROWS, (200, f"{generate_prose(rng, 20_000)} {items[7][1]}")]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    actual = records(
        find_contamination(
            docs, benchmark(spark, items), width=6, shard_bytes=shard_bytes
        )
    )

    assert_same_rows(
        [(row["doc_id"], row["text"], row["found"]) for row in actual],
        [(*r, "own found") for r in rows],
    )
    for row in actual:
        hit_positions = [
            pos
            for span in row["hit_spans"]
            for pos in range(span["first_word"], span["end_word"])
        ]
        assert (
            row["n_words"],
            hit_positions,
            row["item_ids"],
        ) == brute_force_contamination(row["text"], items, 6)
        assert row["n_hit"] == len(hit_positions)
    assert 50 < sum(row["n_hit"] > 0 for row in actual) < 150


def test_corpus_is_not_rescanned_per_shard(spark):
    rng = random.Random(11)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(item_id, generate_prose(rng, 30)) for item_id in range(8)]
    texts = [f"{generate_prose(rng, 20)} {item_text}" for _, item_text in items] + [
        generate_prose(rng, 50) for _ in range(40)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    result_df = find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark(spark, items),
        shard_bytes=200,
    )
    assert collect_tuples(result_df, "doc_id", "item_ids") == [
        (doc_id, [str(doc_id)] * (doc_id < 8)) for doc_id in range(48)
    ]
    assert rows_read.value == 3 * len(texts)


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    item_text = "one two three four five six seven eight nine ten eleven twelve"
    filler = "é " * 20
    rows = [
        (1, f"{filler}«{filler} {item_text.upper()}!"),
        (2, f"So: {item_text}"),
        (3, filler + item_text.partition(" ten")[0]),
        (4, None),
    ]
    annotated_df = find_contamination(
        make_documents_df(spark, rows).checkpoint(), benchmark(spark, [(1, item_text)])
    )
    cleaned_df = remove_contamination(annotated_df)
    expected = [(1, f"{filler}«{filler} !", 12), (*rows[2], 0), (4, None, 0)]
    assert collect_tuples(cleaned_df, "doc_id", "text", "longest_match") == expected
    plan = get_executed_plan(cleaned_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "shard_bytes", [SHARD_BYTES, 10], ids=["one shard", "several shards"]
)
def test_drops_documents_where_span_removal_creates_new_match(spark, shard_bytes):
    items_df = benchmark(spark, [(1, "a b c d"), (2, "p q r s")])
    filler = "own " * 10
    rows = [
        (101, f"{filler}a b p q r s c d"),
        (102, f"{filler}a b p q r s d"),
        *EDGE_CASE_ROWS,
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    single_pass_df = remove_contamination(
        find_contamination(docs.where("doc_id = 101"), items_df, width=4)
    )
    assert single_pass_df.first().text == f"{filler}a b  c d"

    cleaned_df = without_quotations(docs, items_df, width=4, shard_bytes=shard_bytes)
    expected = [(102, f"{filler}a b  d"), *EDGE_CASE_ROWS]
    assert_same_rows(
        collect_tuples(cleaned_df, "doc_id", "text", "found"),
        [(*row, "own found") for row in expected],
    )


def test_both_search_passes_share_one_python_worker_without_shuffle(spark):
    plan = get_executed_plan(
        without_quotations(
            make_documents_df(spark, EDGE_CASE_ROWS).checkpoint(),
            benchmark(spark, [(1, "a b")]),
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_repeated_ngram_shared_by_many_items(spark):
    prefix = "which of the following is the best answer to the question below"
    items_df = benchmark(
        spark, [(item_id, f"{prefix} number {item_id}") for item_id in range(10_000)]
    )
    row = find_contamination(
        make_documents_df(spark, [(1, f"{prefix} then " * 10_000)]), items_df
    ).first()
    assert (row.n_hit, row.item_ids) == (120_000, sorted(map(str, range(10_000))))


def test_handles_long_text_with_many_hits(spark):
    annotated_df = find_contamination(
        make_documents_df(spark, [(1, "é quoted x " * 100_000)]),
        benchmark(spark, [(1, "Quoted")]),
    )
    assert collect_tuples(remove_contamination(annotated_df), "n_hit", "text") == [
        (100_000, "é  x " * 100_000)
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert collect_tuples(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), benchmark(spark, [])
        ),
        "n_hit",
    ) == [(0,)]
    assert (
        find_contamination(
            make_documents_df(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
