from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from modelframes.llm import frames
from modelframes.llm.frames import join_labels
from modelframes.llm.model_files import load_text_model, save_text_model
from modelframes.llm.quality import (
    STATISTICS,
    compute_document_statistics,
    fit_quality_model,
)
from modelframes.llm.subwords import SubwordBags, word_counts
from modelframes.llm.texts import list_array
from modelframes.llm.toxicity import (
    LENGTH_SMOOTHING,
    TrainingExamples,
    TrainingConfig,
    fit_toxicity_model,
)
from modelframes.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, records, collect_tuples

# The insults, misspellings and junk text below are synthetic test data.
INSULTS = "blockhead", "nincompoop", "scoundrel"
MISSPELLED_INSULTS = "blokhead", "nincompoopp", "sc0undrel"


def labels(spark, label_pairs, name: str):
    rows = [{"doc_id": doc_id, name: label} for doc_id, label in label_pairs]
    return create_local_df(spark, rows, f"doc_id bigint, {name} int")


def generate_toxic_text(rng: random.Random, insults: tuple[str, ...]) -> str:
    return " ".join(
        f"{generate_prose(rng, 25)} {rng.choice(insults)}" for _ in range(4)
    )


def generate_junk_text(rng: random.Random) -> str:
    words = generate_prose(rng, rng.randint(40, 200)).split()
    variants = (
        " ".join(word + "###" for word in words),
        " ".join(words[:2] * 40),
        " | ".join(words).upper(),
    )
    return rng.choice(variants)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(12)
    targets = [int(i % 5 == 0) for i in range(500)]
    texts = [
        (
            generate_toxic_text(rng, INSULTS)
            if label
            else generate_prose(rng, rng.randint(3, 200))
        )
        for label in targets
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    labels_df = labels(
        spark, [*enumerate(targets), (-5, 0), (-1, 0), (None, 1), (-2, None)], "toxic"
    )
    return fit_toxicity_model(
        docs, labels_df, training=TrainingConfig(max_per_class=250)
    )


@pytest.fixture(scope="module")
def quality_case(spark):
    rng = random.Random(13)
    targets = [int(i % 5 > 0) for i in range(500)]
    texts = [
        generate_prose(rng, rng.randint(3, 300)) if label else generate_junk_text(rng)
        for label in targets
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    return (
        fit_quality_model(docs, labels(spark, enumerate(targets), "quality")),
        texts,
        np.array(targets),
    )


@pytest.mark.parametrize(
    "broadcast_rows", [frames.BROADCAST_ROWS, 0], ids=["broadcast", "sifted"]
)
def test_join_labels_drops_invalid_and_conflicting_labels(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    docs = make_documents_df(
        spark, [(1, None), (2, "b"), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, 7), (4, None), (4, 0), (None, 1), (9, 1)],
        "mark",
    )
    labels_df = labels_df.withColumn("doc_id", labels_df["doc_id"].cast("int"))
    assert collect_tuples(join_labels(docs, labels_df, "mark", "doc_id", "text")) == [
        (1, "", 1),
        (4, "d", 0),
    ]


def test_subwords_are_character_ngrams_with_word_boundary_markers():
    bags = SubwordBags.of(["Éa, éa!", "", "x abcde"])
    buckets, offsets = bags.flattened()
    assert (
        bags.sizes().tolist() == np.diff(offsets).tolist() == [6, 0, 1 + 5 + 4 + 3 + 2]
    )
    assert buckets[:3].tolist() == buckets[3:6].tolist() and len(set(buckets)) == 3 + 15


def test_all_sampled_subwords_have_embeddings_and_downsampling_drops_whole_texts(spark):
    rng = random.Random(20)
    texts = [
        generate_toxic_text(rng, INSULTS) if i < 10 else generate_prose(rng, 80)
        for i in range(200)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    labels_df = labels(spark, [(i, int(i < 10)) for i in range(200)], "toxic")
    doc_subwords = [set(SubwordBags.of([text]).buckets) for text in texts]

    full_model = fit_toxicity_model(docs, labels_df)
    assert (
        set(full_model.buckets) == set().union(*doc_subwords)
        and full_model.embeddings.any(axis=1).all()
    )
    sampled_buckets = set(
        fit_toxicity_model(
            docs, labels_df, training=TrainingConfig(max_entries=30_000)
        ).buckets
    )
    sampled = [subwords for subwords in doc_subwords if subwords <= sampled_buckets]
    assert (
        sampled_buckets == set().union(*sampled)
        and sampled[:10] == doc_subwords[:10]
        and 10 < len(sampled) < 50
    )


def test_toxicity_gradients_match_finite_differences_of_reference_loss():
    texts = ["ab ab, Abc", "", "abc é", "x ab"]
    targets = [1, 0, 0, 1]
    words = ["ab", "abc", "x", "é"]
    counts_table = pa.Table.from_pylist(word_counts(texts)).append_column(
        "label", pa.array(targets)
    )
    vocabulary = {
        "word": [word.encode() for word in words],
        "buckets": list_array(*SubwordBags.of(words).flattened()),
    }
    examples = TrainingExamples.of(counts_table, pa.table(vocabulary))
    rng = np.random.default_rng(21)
    parameters = (
        rng.normal(0, 30, (len(examples.buckets), 3)),
        rng.normal(size=(3, 2)),
        np.array([0.5, -1]),
    )

    def loss() -> float:
        embeddings, weights, bias = parameters
        total = 0.0
        for text, label in zip(texts, targets):
            rows = np.searchsorted(
                examples.buckets, SubwordBags.of([text]).flattened()[0]
            )
            exp_logits = np.exp(
                embeddings[rows].sum(axis=0) / (len(rows) + LENGTH_SMOOTHING) @ weights
                + bias
            )
            total -= np.log(exp_logits[label] / exp_logits.sum())
        return total

    for values, gradient in zip(
        parameters, examples.gradients(*parameters), strict=True
    ):
        for index in np.ndindex(values.shape):
            base_loss = loss()
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (loss() - base_loss) / 1e-6, rel=1e-3, abs=1e-8
            )
            values[index] -= 1e-6


def test_toxicity_model_generalizes_to_unseen_texts_and_misspellings(toxicity_model):
    rng = random.Random(14)
    clean_scores = toxicity_model.scores(
        [generate_prose(rng, n_words) for n_words in range(1, 200)]
    )
    assert (
        clean_scores.max()
        < 0.3
        < toxicity_model.scores(
            [generate_toxic_text(rng, INSULTS) for _ in range(50)]
        ).min()
    )
    assert (
        toxicity_model.scores(
            [generate_toxic_text(rng, MISSPELLED_INSULTS) for _ in range(50)]
        ).min()
        > 2 * clean_scores.max()
    )


def test_toxicity_score_is_softmax_of_average_embedding(toxicity_model):
    text = "you nincompoop " + generate_prose(random.Random(15), 30)
    buckets, counts = np.unique(
        SubwordBags.of([text]).flattened()[0], return_counts=True
    )
    vectors = dict(zip(toxicity_model.buckets, toxicity_model.embeddings))
    average = sum(
        count * vectors.get(bucket, 0) for bucket, count in zip(buckets, counts)
    ) / (counts.sum() + LENGTH_SMOOTHING)
    exp_logits = np.exp(average @ toxicity_model.weights + toxicity_model.bias)
    assert toxicity_model.scores([text])[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-5
    )


def test_document_statistics_match_hand_computed_values():
    values = dict(
        zip(
            STATISTICS,
            compute_document_statistics(["", "Éb c, 12## Éb c, 12##"])[1],
            strict=True,
        )
    )
    char_stats = [
        round(np.sin(values[name]) ** 2 * (21 + 120)) for name in STATISTICS[2:6]
    ]
    word_stats = [
        round(np.sin(values[name]) ** 2 * (6 + 20)) for name in STATISTICS[6:]
    ]
    assert (char_stats, word_stats) == ([2, 4, 2, 4], [4, 3, 1, 1])


def test_quality_model_matches_reference_discriminant_with_explicit_inverses(
    quality_case,
):
    model, texts, targets = quality_case
    features = compute_document_statistics(texts)
    priors = (np.bincount(targets) + 1) / (len(targets) + 2)
    covariances = [np.cov(features[targets == label].T, bias=True) for label in (0, 1)]
    pooled = np.average(covariances, axis=0, weights=priors)
    log_densities = []
    for label in (0, 1):
        covariance = 0.97 * (0.75 * covariances[label] + 0.25 * pooled) + np.diag(
            0.03 * features.var(axis=0) + 1e-6
        )
        centered = features - features[targets == label].mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        log_densities.append(
            np.log(priors[label]) - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    assert np.allclose(
        [model.poor.log_density(features), model.good.log_density(features)],
        log_densities,
        atol=1e-5,
    )


def test_quality_model_separates_unseen_prose_from_junk(quality_case):
    rng, model = random.Random(16), quality_case[0]
    assert (
        model.scores([generate_prose(rng, n_words) for n_words in range(3, 400)]) >= 0.5
    ).mean() > 0.99
    assert model.scores([generate_junk_text(rng) for _ in range(100)]).max() < 0.5


def test_log_odds_break_score_ties(spark, quality_case):
    model, texts, _ = quality_case
    docs = make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]).selectExpr(
        "*", "'own' AS log_odds"
    )
    rows = records(model.transform(docs, log_odds_col="log_odds"), "log_odds")
    sorted_texts = [row["text"] or "" for row in rows]
    scores = [row["score"] for row in rows]
    assert [row["log_odds"] for row in rows] == pytest.approx(
        model.log_odds(sorted_texts)
    )
    assert scores == sorted(scores) == pytest.approx(model.scores(sorted_texts))
    assert len({row["log_odds"] for row in rows}) > len(set(scores))


def test_scores_edge_case_rows_without_shuffle(spark, toxicity_model, quality_case):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_prose(random.Random(17), 60_000)),
        (2, "x" * 200_000),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows)).checkpoint()
    for model in (toxicity_model, quality_case[0]):
        assert "Exchange" not in get_executed_plan(model.transform(docs))
        scored = records(model.transform(docs))
        assert len(scored) == len(rows) and all(
            0 <= row["score"] <= 1 for row in scored
        )
        assert [row["score"] for row in scored] == pytest.approx(
            [model.scores([r["text"] or ""])[0] for r in scored]
        )


def test_save_load_round_trip_preserves_scores(
    spark, output, toxicity_model, quality_case
):
    texts = ["", generate_toxic_text(random.Random(19), INSULTS), *quality_case[1][:20]]
    empty_model = fit_toxicity_model(
        make_documents_df(spark, []), labels(spark, [], "toxic")
    )
    for i, model in enumerate((toxicity_model, quality_case[0], empty_model)):
        save_text_model(spark, model, f"{output}/{i}.json")
        assert np.array_equal(
            load_text_model(spark, f"{output}/{i}.json").scores(texts),
            model.scores(texts),
        )


@pytest.mark.parametrize("fit", [fit_toxicity_model, fit_quality_model])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, fit):
    docs = make_documents_df(spark, [(1, "some text"), (2, "MORE ###")])
    assert fit(docs, labels(spark, [(1, 1), (2, 1)], "mark"), "mark").scores(
        ["", "any"]
    ) == pytest.approx(0.75)
    empty_model = fit(make_documents_df(spark, []), labels(spark, [], "mark"), "mark")
    assert empty_model.scores(["", "any"]) == pytest.approx(0.5)
    assert empty_model.transform(make_documents_df(spark, [])).collect() == []
