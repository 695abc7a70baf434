from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from modelframes.llm import frames, near_duplicates
from modelframes.llm.bag_minhash import ShingleBags, merge_similar, compute_signatures
from modelframes.llm.components import connected_components
from modelframes.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
    replace_random_words,
)
from tests.support import assert_same_rows, collect_tuples


def count_shingles(text: str) -> Counter:
    words = re.findall("[^ \t-\r]+", text.lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_cluster_ids(texts: list[str]) -> list[int]:
    """Compare all pairs and return, for each text, the index of the first text in its cluster."""
    bags = [
        {
            (shingle, n)
            for shingle, count in count_shingles(text).items()
            for n in range(count)
        }
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(bags[left] & bags[right])
        if (
            texts[left] == texts[right]
            or 5 * overlap >= 4 * (len(bags[left]) + len(bags[right]) - overlap) > 0
        ):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_adversarial_texts() -> list[str]:
    """Build near duplicates with outliers, an edit chain, texts sharing a passage, and pairs at the threshold."""
    rng = random.Random(6)
    original = generate_prose(rng, 100)
    passage = generate_prose(rng, 50)
    chain = [generate_prose(rng, 100)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        original,
        *chain,
        *(replace_random_words(rng, original, 1 + n % 4) for n in range(100)),
    ]
    texts += [f"{passage} {generate_prose(rng, 3 + n % 25)}" for n in range(100)]
    texts += [generate_prose(rng, 40) for _ in range(30)]
    words = [f"w{i}" for i in range(104)]
    texts += [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "la " * 30,
        "la " * 33,
        "la " * 90,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "left, right",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3, 5, 0], [4, 5, 1]),
        ([700, 1], [1000, 0]),
        ([2] * 300, [3] * 300),
        ([6], [7]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(left, right):
    texts = [
        "".join(f"w{word} " * weight for word, weight in enumerate(weights))
        for weights in (left, right)
    ]
    first, second = compute_signatures(ShingleBags.of(texts, 1), 8192)
    assert (first == second).mean() == pytest.approx(
        sum(map(min, left, right)) / sum(map(max, left, right)), abs=0.02
    )


def test_signature_is_independent_of_batch():
    texts = ["one", "", *make_adversarial_texts()[:40]]
    unbatched = np.vstack(
        [compute_signatures(ShingleBags.of([text], 5), 160) for text in texts]
    )
    assert np.array_equal(compute_signatures(ShingleBags.of(texts, 5), 160), unbatched)


def test_local_clustering_matches_brute_force():
    texts = make_adversarial_texts()
    assert merge_similar(
        np.arange(len(texts)), ShingleBags.of(texts, 5), 0.8
    ).tolist() == brute_force_cluster_ids(texts)


def test_connected_components_of_shuffled_path_and_star(spark):
    path = random.Random(7).sample(range(40), 40)
    edges = [*pairwise(path), *((900, leaf) for leaf in range(100, 400)), (5000, 5000)]
    roots_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert collect_tuples(roots_df) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 900]
    ]


def test_chunking_oversized_buckets_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(near_duplicates, "_COST_OF_SPLITTING", 2)
    texts = make_adversarial_texts()
    texts += texts[:1] * 120
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(piece_bytes=15_000)
    )
    assert collect_tuples(clusters_df) == list(
        enumerate(brute_force_cluster_ids(texts))
    )


def make_shared_passage_texts(n_texts: int) -> list[str]:
    """Build texts from one common passage plus two of 30 others, and append some edited copies."""
    rng = random.Random(9)
    common, *passages = (generate_prose(rng, 30) for _ in range(31))
    texts = [
        " ".join([common, *pair])
        for pair in rng.sample(list(permutations(passages, 2)), n_texts)
    ]
    return texts + [
        replace_random_words(rng, text, 1 + i % 3) for i, text in enumerate(texts[:30])
    ]


def test_clustering_shared_passage_texts_matches_brute_force():
    texts = make_shared_passage_texts(300)
    assert merge_similar(
        np.arange(len(texts)), ShingleBags.of(texts, 5), 0.8
    ).tolist() == brute_force_cluster_ids(texts)


def test_splitting_shared_passage_bucket_preserves_clusters(spark, monkeypatch):
    texts = make_shared_passage_texts(600)
    candidate_counts = []
    original_verify = near_duplicates._verified_links

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verify_spy)
    nodes_df = make_documents_df(spark, enumerate(texts)).selectExpr(
        "doc_id AS node", "text", "1000 AS size"
    )
    single_bucket_df = nodes_df.selectExpr("0L AS arena", "node", "node AS class")
    edges_df = near_duplicates._find_cross_cluster_edges(
        single_bucket_df, nodes_df, SimilarityConfig(piece_bytes=5000)
    )
    roots = dict(collect_tuples(connected_components(edges_df)))
    assert [
        roots.get(node, node) for node in range(len(texts))
    ] == brute_force_cluster_ids(texts)
    # Without splitting, the bucket has 126 chunks and each text would be replicated to 126 chunk pairs.
    assert len(roots) > 100 and candidate_counts[0] < 10 * len(texts)


@pytest.mark.parametrize(
    "broadcast_rows", [frames.BROADCAST_ROWS, 0], ids=["broadcast", "sifted"]
)
def test_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(8)
    long_text = generate_prose(rng, 60_000)
    rows = [
        *EDGE_CASE_ROWS,
        (9, long_text),
        (8, replace_random_words(rng, long_text, 300)),
        (7, "A  ROW delivered\ntwice"),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = set(rows) - {(-4, ""), (None, None), (9, long_text), rows[-1]}
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text", "digest"),
        [(*row, "own digest") for row in expected],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0
