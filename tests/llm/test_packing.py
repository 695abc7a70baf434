from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelframes.llm.packing import (
    Packing,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from modelframes.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_token_ids,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, records, collect_tuples

VOCABULARY = "word_bpe_49k.json"


def group_by_sequence(chunks: list[dict], capacity: int) -> dict[int, list[dict]]:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (chunk["length"] for chunk in sequence), initial=0
        )
        assert [
            chunk["offset"] for chunk in sequence
        ] == offsets and total_length <= capacity
    return sequences


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_best_fit_matches_linear_scan_of_bins(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= 20]
        bin_loads.append(
            length
            + (bin_loads.pop(bin_loads.index(max(candidates))) if candidates else 0)
        )
    assert sorted(best_fit_decreasing(np.array(lengths), 20)[2]) == sorted(bin_loads)


def test_multilevel_packing_places_every_token_once(spark):
    rng = random.Random(1)
    rows = [(i, generate_prose(rng, rng.randint(1, 30))) for i in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (900, generate_prose(rng, 20_000)),
        (901, "a " * 127),
        (902, "a " * 128),
    ]
    packing = Packing(capacity=128, slack=0, buffer_bytes=1, group_bins=16, fan_in=4)
    docs_df = add_conflicting_columns(make_documents_df(spark, rows, 12))
    packed_df = pack_documents(docs_df, tokenizer_path(VOCABULARY), 1, packing)

    expected = []
    for doc_id, text in rows:
        ids = np.array(reference_token_ids(VOCABULARY, text, 1), "<u4")
        parts = [ids[start : start + 128] for start in range(0, len(ids), 128)]
        expected += [
            (doc_id, i, 128 * i, len(part), part.tobytes())
            for i, part in enumerate(parts)
        ]
    chunks = records(packed_df)
    assert_same_rows([tuple(chunk.values())[:5] for chunk in chunks], expected)
    sequences = group_by_sequence(chunks, 128)
    assert len(sequences) <= 1.02 * sum(chunk[3] for chunk in expected) / 128
    assembled = {
        sequence_id: b"".join(chunk["ids"] for chunk in sequence)
        for sequence_id, sequence in sequences.items()
    }
    assert (
        dict(collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
        == assembled
    )


def test_merges_underfull_bins_across_partitions(spark):
    docs_df = make_documents_df(spark, [(i, "a a a") for i in range(40)], 20)
    packed_df = pack_documents(
        docs_df, tokenizer_path(VOCABULARY), 1, Packing(capacity=64, slack=0)
    )
    assert len(group_by_sequence(records(packed_df), 64)) == math.ceil(40 * 4 / 64)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_path(VOCABULARY), 1
        ).count()
        == 0
    )


def test_rejects_fan_in_of_one():
    with pytest.raises(ValueError, match="fan_in"):
        Packing(fan_in=1)
