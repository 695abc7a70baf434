from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelframes.llm import recompression, relays
from modelframes.llm.recompression import WindowSignatures, recompression_levels
from modelframes.llm.relays import ShuffleRouter
from modelframes.llm.repeats import remove_repeated_passages
from modelframes.llm.vectors import mix64
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Document,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
    replace_random_words,
)
from tests.support import assert_same_rows, get_executed_plan, records, collect_tuples


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def brute_force_remove_repeats(rows: list[Document], width: int) -> list[tuple]:
    """Return each row's id, original word count and the words left after removing repeated windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results[doc_id, text] = (
            doc_id,
            len(words),
            [word for i, word in enumerate(words) if i not in removed],
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(
    result: list[dict], rows: list[Document], width: int
) -> None:
    assert_same_rows(
        [(r["doc_id"], r["n_words"], split_words(r["text"])) for r in result],
        brute_force_remove_repeats(rows, width),
    )
    for row in result:
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["removed_spans"]
        )
        assert row["n_removed"] == row["n_words"] - len(split_words(row["text"]))


@pytest.mark.parametrize("width", [1, 2, 7, 20, 50])
@pytest.mark.parametrize("n_distinct", [1, 2, 3, 500])
def test_equal_windows_share_anchor_and_unique_cover_hash_with_distinct_occurrences(
    width, n_distinct, monkeypatch
):
    monkeypatch.setattr(recompression, "_STRETCH", 1000)
    rng = random.Random(width * n_distinct)
    phrases = [
        rng.choices(range(n_distinct), k=rng.choice([1, 2, 3, 5, width]))
        for _ in range(40)
    ]
    words = [
        word
        for _ in range(400)
        for word in rng.choice(phrases) * rng.choice([1, 1, 2, 12])
    ]
    signatures_by_window = defaultdict(list)
    signatures = WindowSignatures.of(mix64(np.array(words, np.uint64)), width)
    for start, signature in enumerate(
        zip(signatures.anchors, signatures.occurrences, zip(*signatures.covers))
    ):
        signatures_by_window[tuple(words[start : start + width])].append(signature)
    for group in signatures_by_window.values():
        anchors, occurrences, covers = zip(*group)
        assert len(set(anchors)) == len(set(covers)) == 1 and len(
            set(occurrences)
        ) == len(group)
    assert [len(set(half)) for half in signatures.covers] == [
        len(signatures_by_window)
    ] * 2


def test_cover_hash_matches_top_level_symbols_of_isolated_window():
    words = mix64(np.random.default_rng(3).integers(0, 6, 200).astype(np.uint64))
    covers = WindowSignatures.of(words, 20).covers
    cover_sizes = []
    for start in range(len(words) - 19):
        top_symbols = {}
        for symbols in recompression_levels(words[start : start + 20], 7):
            offsets = np.cumsum(symbols.widths) - symbols.widths
            for i in symbols.decided_within(20):
                span = range(offsets[i], offsets[i] + symbols.widths[i])
                top_symbols |= dict.fromkeys(
                    span, (span.start, int(mix64(symbols.names[[i]], 0)[0]))
                )
        cover = set(top_symbols.values())
        total = (
            sum(
                symbol_hash * recompression._POSITION_HASH_BASES[0] ** offset
                for offset, symbol_hash in cover
            )
            % 2**64
        )
        assert covers[0, start] == mix64(np.array([total], np.uint64))[0]
        cover_sizes.append(len(cover))
    assert np.mean(cover_sizes) < 10


def test_router_sends_few_large_batches_when_block_count_is_high():
    hashes = mix64(np.arange(100_000, dtype=np.uint64)).view(np.int64)
    entries = pa.table(
        {"blocks": np.full(len(hashes), 70_000, np.int32), "names": hashes}
    )
    batches = ShuffleRouter.between(262_144, n_tasks=4096).posted(
        70_000, entries, settled=entries[:0]
    )
    hash_batches = batches["names"].to_pylist()
    assert len(hash_batches) == 512 and min(map(len, hash_batches)) > 100
    assert sorted(value for batch in hash_batches for value in batch) == sorted(hashes)


def test_recompression_shortens_text_and_yields_few_anchors():
    words = mix64(np.arange(20_000, dtype=np.uint64))
    *_, top_level = recompression_levels(words, 7)
    assert top_level.widths.sum() == len(words) and len(top_level.names) < 0.15 * len(
        words
    )
    assert len(set(WindowSignatures.of(words, 20).occurrences)) < 0.3 * len(words)


@pytest.mark.parametrize("width, fan_out", [(3, 1000), (20, 1000), (20, 8), (20, 3)])
def test_removal_matches_brute_force_across_many_blocks(
    spark, width, fan_out, monkeypatch
):
    monkeypatch.setattr(relays, "MAX_FAN_OUT", fan_out)
    rng = random.Random(5)
    passage = generate_prose(rng, 60)
    short_passage = generate_prose(rng, 19)
    original = generate_prose(rng, 200)
    texts = [
        f"{generate_prose(rng, n)}\n{passage}\t{generate_prose(rng, 90 - n)}"
        for n in range(90)
    ]
    texts += [
        f"{generate_prose(rng, 25)} {short_passage} {generate_prose(rng, 25)}"
        for _ in range(20)
    ]
    texts += [replace_random_words(rng, original, n % 6) for n in range(30)]
    texts += [" ".join(rng.choices("ab", [9, 1], k=n)) for n in range(15, 75)]
    texts += [
        "x " * 19,
        "x " * 20,
        "x " * 21,
        "x y " * 5000,
        "y x " * 10,
        passage.upper(),
    ]
    texts += [f"{generate_prose(rng, 70_000)} {original}"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, passage), (5, texts[5])] + EDGE_CASE_ROWS * (
        width == 20
    )
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    assert_matches_brute_force(
        records(remove_repeated_passages(docs_df, width, block_bytes=30_000)),
        rows,
        width,
    )


def test_preserves_whitespace_and_shuffles_texts_once(spark):
    docs_df = make_documents_df(
        spark, [(1, " a b c\n"), (2, "é\ta  b c \nz\n\na b c"), (3, "a b c")]
    ).checkpoint()
    result_df = remove_repeated_passages(docs_df, width=3)
    assert (
        get_executed_plan(result_df).split("Initial Plan")[0].count("ReusedExchange")
        == 2
    )
    spans = [{"start": 1, "end": 4}, {"start": 5, "end": 8}]
    assert collect_tuples(result_df)[:2] == [
        (1, " a b c\n", 3, 0, []),
        (2, "é\tz\n\n", 8, 6, spans),
    ]


def test_handles_skew_from_duplicate_rows_and_ids(spark):
    rows = (
        [(1, "p q r s")] * 2500
        + [(2, "p q r t")]
        + [(3, f"u v w {i}") for i in range(2500)]
    )
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), width=3, block_bytes=50_000
    )
    counts = collect_tuples(result_df.groupBy("doc_id", "n_removed").agg(F.count("*")))
    assert counts == [(1, 0, 2500), (2, 3, 1), (3, 0, 1), (3, 3, 2499)]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "no windows"])
def test_handles_input_without_windows(spark, rows):
    assert_matches_brute_force(
        records(remove_repeated_passages(make_documents_df(spark, rows))), rows, 20
    )
