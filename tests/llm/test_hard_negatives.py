from __future__ import annotations

import itertools
import math
import struct
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from modelframes.llm import hard_negatives, queries
from modelframes.llm.hard_negatives import (
    MiningConfig,
    fill_windows,
    mine_hard_negatives,
)
from modelframes.session import create_local_df
from tests.support import assert_matches_sql, collect_tuples


def embeddings(spark, rows):
    row_dicts = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    df = create_local_df(
        spark, row_dicts, "vec_id bigint, embedding array<double>, label string"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(["id", "vector", "score", "cell", "is_anchor"], F.lit("own"))
    )


def brute_force_triplets(
    rows: list[tuple], anchor_ids: list[int], config: MiningConfig
) -> list[tuple]:
    quantized = {
        row_id: ([math.floor(config.scale * x) for x in vector], label)
        for row_id, vector, label in rows
    }
    triplets = []
    for anchor_id in anchor_ids:
        anchor_vector, anchor_label = quantized[anchor_id]
        scores = {
            row_id: sum(a * b for a, b in zip(anchor_vector, vector))
            for row_id, (vector, _) in quantized.items()
        }
        ranked_ids = sorted(
            quantized.keys() - {anchor_id}, key=lambda row_id: (-scores[row_id], row_id)
        )
        for positive in [
            row_id for row_id in ranked_ids if quantized[row_id][1] == anchor_label
        ][: config.n_positives]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            negatives = [
                row_id
                for row_id in ranked_ids
                if quantized[row_id][1] != anchor_label
                and low <= 100 * scores[row_id] <= high
            ]
            for rank, negative in enumerate(negatives[: config.n_negatives], 1):
                triplets.append(
                    (
                        anchor_id,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(3, 4, 0, 100, scale=1.0, block_values=400),
        MiningConfig(scale=2.0**28),
    ],
    ids=["usual", "ties_in_many_blocks", "beyond_doubles"],
)
def test_triplets_match_brute_force(spark, mining):
    rng = np.random.default_rng(1)
    rows = list(
        zip(
            range(-100, 100),
            rng.normal(size=(200, 4)).tolist(),
            rng.choice(list("aabc"), 200).tolist(),
        )
    )
    expected = brute_force_triplets(rows, list(range(-100, 100, 5)), mining)
    assert (
        collect_tuples(
            mine_hard_negatives(
                embeddings(spark, rows), F.col("vec_id") % 5 == 0, mining
            )
        )
        == expected
        != []
    )


def test_handles_edge_case_rows_and_non_positive_score_windows(spark):
    valid_rows = [
        (-(2**63), [1.0, 0.0], "a"),
        (1, [], "b"),
        (2, [0.0, 5.0, 7.0], "b"),
        (3, [0.0, 1.0], "a"),
        (4, [-10.0], "a"),
        (5, [-5.0, 0.0], "b"),
        (6, [10.0, 0.0], "a"),
        *[(10 + score, [float(score)], "c") for score in (2, 3, 9, 10)],
        (2**63 - 1, [3.0], "alone"),
    ]
    invalid_vector_rows = [
        (30 + i, [4.0, x], "b")
        for i, x in enumerate([None, math.nan, math.inf, -math.inf, 1e300])
    ]
    ignored_rows = [
        *invalid_vector_rows,
        (None, [4.0], "b"),
        (40, None, "b"),
        (41, [4.0], None),
        valid_rows[3],
        (6, [4.0], "b"),
    ]
    config = MiningConfig(scale=1.0)
    df = embeddings(spark, valid_rows + ignored_rows)

    actual = collect_tuples(mine_hard_negatives(df, F.lit(True), config))
    assert actual == brute_force_triplets(
        valid_rows, [row[0] for row in valid_rows], config
    )
    first_anchor_pairs = [
        (positive, negative)
        for anchor, positive, _, negative, *_ in actual
        if anchor < 0
    ]
    assert first_anchor_pairs == [(3, 1), (3, 2), (6, 19), (6, 13), (6, 2**63 - 1)]
    assert mine_hard_negatives(df, F.lit(None).cast("boolean")).isEmpty()
    assert mine_hard_negatives(df.limit(0), F.lit(True)).isEmpty()


def test_candidates_from_identical_vectors_are_capped_at_window_capacity():
    block = pa.table(
        {"id": range(20_000), "label": [1] * 20_000, "vector": [[0.5]] * 20_000}
    )
    positives = {"positive_ids": [[-2, -3]], "positive_scores": [[2**16, 2**16 - 1]]}
    anchors = pa.table({"id": [-1], "label": [0], "vector": [[1.0]], **positives})
    (candidates,) = hard_negatives._candidate_sort_keys(MiningConfig(), anchors, block)
    assert [
        int.from_bytes(key[-8:]) - 2**63 for key in candidates["key"].to_pylist()
    ] == list(range(10))


def test_fill_windows_consumes_keys_lazily():
    pack_key = partial(struct.pack, hard_negatives._KEY, 2**63)
    infinite_keys = (
        pack_key(2**63 - 51, True, 2**63 + negative_id)
        for negative_id in itertools.count(2)
    )
    triplets = fill_windows(
        MiningConfig(),
        itertools.chain([pack_key(2**63 - 101, False, 2**63 + 1)], infinite_keys),
    )
    assert list(itertools.islice(triplets, 2)) == [
        (0, 1, 1, 2, 100, 50),
        (0, 1, 2, 3, 100, 50),
    ]


def test_hard_negatives_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.hard_negatives(spark, data_dir), queries.HARD_NEGATIVES_SQL, data_dir
    )
