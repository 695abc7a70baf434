from __future__ import annotations

import math
import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from modelframes.llm import fingerprints
from modelframes.llm.fingerprints import fingerprint_texts, likeness
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, collect_tuples

WEIGHTS = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([3, 5, 0], [4, 5, 1]),
    ([70, 1], [200, 0]),
    ([2] * 40, [3] * 40),
    ([1], [2]),
]


def chained_hash(*fields: bytes) -> int:
    """Compute Spark's ``xxhash64`` as an unsigned integer, using each field's hash to seed the next."""
    hash_value = 42
    for field in fields:
        hash_value = xxhash.xxh64_intdigest(field, hash_value)
    return hash_value


def reference_term_key(word: bytes, weight: int, sample: int, seed: int) -> float:
    """Compute a term's key using the standard consistent weighted sampling formulas."""
    term_hash = struct.pack("<Q", chained_hash(word, struct.pack("<i", seed)))
    first_hash, second_hash = (
        chained_hash(term_hash, struct.pack("<i", salt)) for salt in (sample, ~sample)
    )
    u1, u2 = (
        ((hash_value >> 32) + 0.5) / 2**32 for hash_value in (first_hash, second_hash)
    )
    r = -math.log(u1) - math.log(u2)
    c = -math.log(
        math.prod((bits + 0.5) / 2**16 for bits in divmod(first_hash % 2**32, 2**16))
    )
    b = -math.log(u2) / r
    t = math.floor(math.log(weight) / r + b)
    return c / math.exp(r * (t - b + 1))


def adjacent_key_codes(key: float) -> set[str]:
    """Return the hex codes of all doubles within 64 ULPs of a key, since the formulas round differently."""
    (bits,) = struct.unpack("<q", struct.pack("<d", key))
    return {
        f"{chained_hash(struct.pack('<q', bits + offset)) % 2**16:04x}"
        for offset in range(-64, 65)
    }


@pytest.mark.parametrize("seed", [0, 7])
def test_samples_match_reference_implementation(spark, seed):
    rng = random.Random(12)
    texts = [None, " \t", "One", "a A b", "Ünïcode 東京 😀", "often " * 900 + "once"]
    texts += [generate_prose(rng, n_words) for n_words in (5, 60, 700)]
    actual = dict(
        collect_tuples(
            fingerprint_texts(
                make_documents_df(spark, enumerate(texts)), n_samples=16, seed=seed
            )
        )
    )
    for doc_id, text in enumerate(texts):
        weights = Counter((text or "").lower().encode().split() or [b""])
        for sample in range(16):
            min_key = min(
                reference_term_key(word, weight, sample, seed)
                for word, weight in weights.items()
            )
            assert actual[doc_id][4 * sample : 4 * sample + 4] in adjacent_key_codes(
                min_key
            ), (doc_id, sample)


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    def make_text(trial: int, weights: list[int]) -> str:
        return "".join(
            f"t{trial}w{word_index} " * weight
            for word_index, weight in enumerate(weights)
        )

    rows = [
        (case, trial, side, make_text(trial, weights))
        for case, pair in enumerate(WEIGHTS)
        for trial in range(150)
        for side, weights in enumerate(pair)
    ]
    texts_df = spark.createDataFrame(rows, "case int, trial int, side int, text string")
    grouped_pairs = fingerprint_texts(texts_df, ["case", "trial", "side"]).groupBy(
        "case", "trial"
    )
    similarity_df = grouped_pairs.agg(
        likeness(F.min("fingerprint"), F.max("fingerprint")).alias("likeness")
    )
    expected = [sum(map(min, *pair)) / sum(map(max, *pair)) for pair in WEIGHTS]
    assert [
        mean
        for _, mean in collect_tuples(similarity_df.groupBy("case").avg("likeness"))
    ] == pytest.approx(expected, abs=0.02)


def test_pruning_does_not_change_fingerprints(spark, monkeypatch):
    rng = random.Random(11)
    docs = make_documents_df(
        spark,
        enumerate(
            generate_prose(rng, n_words) for n_words in [*range(1, 900, 30), 60_000]
        ),
    )
    with_pruning = collect_tuples(fingerprint_texts(docs))
    monkeypatch.setattr(fingerprints, "_HOPELESS", math.inf)
    assert collect_tuples(fingerprint_texts(docs)) == with_pruning


def test_handles_edge_case_rows_and_equivalent_texts_without_python_udfs(spark):
    rows = [*EDGE_CASE_ROWS, (1, "Twice a ROW\n delivered ")]
    result_df = fingerprint_texts(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    actual = dict(collect_tuples(result_df))
    assert set(actual) == {doc_id for doc_id, _ in rows} and {
        len(fingerprint) for fingerprint in actual.values()
    } == {256}
    assert actual[-5] == actual[-4] == actual[-3] != actual[-1] == actual[1]
    assert fingerprint_texts(make_documents_df(spark, [])).collect() == []


def test_likeness_is_fraction_of_matching_samples(spark):
    candidates = "000011112222abcd", "0000111122223333", None
    row = (
        spark.range(1)
        .select(
            *[
                likeness(F.lit(candidates[0]), F.lit(candidate).cast("string"))
                for candidate in candidates
            ]
        )
        .first()
    )
    assert tuple(row) == (1.0, 0.75, None)
