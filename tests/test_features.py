"""Tests for profiling and preprocessing feature tables that contain edge cases."""

from __future__ import annotations

import pytest

from modelframes.operators import profiling
from modelframes.operators.preprocessing import (
    IMPUTE_STRATEGIES,
    FeatureSelector,
    Imputer,
    PolynomialTerms,
    Scaler,
    encode_labels,
)
from modelframes.plans.preparation import (
    profile_dataset,
    load_preprocessor,
    prepare_features,
)
from modelframes.roles import Roles
from modelframes.session import create_local_df
from modelframes.sources.files import read_csv
from modelframes.sources.output import OutputFolder
from tests.support import NAN, assert_same_rows, records, collect_tuples

LENGTH_COLUMN = "len. (cm)"
ROLES = Roles("id", (LENGTH_COLUMN, "constant", "absent"), "the.label")


@pytest.fixture
def awkward(spark):
    """Edge-case DataFrame: column names that need quoting, constant and all-null features, null, NaN and tied modes."""
    lengths_and_labels = [
        (1.0, 0),
        (1.0, 0),
        (2.0, 0),
        (3.0, 1),
        (9.0, 1),
        (9.0, 1),
        (NAN, 1),
        (None, None),
    ]
    rows = [
        {"id": i, LENGTH_COLUMN: length, "constant": 0.1, "the.label": label}
        for i, (length, label) in enumerate(lengths_and_labels)
    ]
    return create_local_df(
        spark,
        rows,
        f"id int, `{LENGTH_COLUMN}` double, constant double, absent double, `the.label` int",
    )


def lengths(df):
    return [row[LENGTH_COLUMN] for row in records(df, "id")]


def test_describe_interpolates_quartiles_and_keeps_all_null_features(awkward):
    assert_same_rows(
        collect_tuples(profiling.describe(awkward, ROLES.features).drop("std_value")),
        [
            (LENGTH_COLUMN, 6, 25 / 6, 1.0, 1.25, 2.5, 7.5, 9.0),
            ("constant", 8, *[0.1] * 6),
            ("absent", 0, *[None] * 6),
        ],
    )


def test_missing_counts_distinguish_null_from_nan_and_are_zero_for_empty_table(awkward):
    counts = collect_tuples(profiling.missing_counts(awkward, ROLES.features))
    assert counts == [
        ("absent", 8, 8, 0, 8),
        ("constant", 8, 0, 0, 0),
        (LENGTH_COLUMN, 8, 1, 1, 2),
        ("total", 24, 9, 1, 10),
    ]
    assert collect_tuples(profiling.missing_counts(awkward.limit(0), ["absent"])) == [
        ("absent", 0, 0, 0, 0),
        ("total", 0, 0, 0, 0),
    ]
    empty_df = awkward.limit(0).selectExpr("*", "'train' AS part")
    assert collect_tuples(profiling.overview(empty_df, ROLES, "part")) == [
        ("all", 0, 3, 0, 0, 0)
    ]


def test_anova_skips_null_and_non_finite_elements_and_leaves_undefined_scores_null(
    spark,
):
    vectors = [
        (0, [1.0, 0.1, 5.0]),
        (0, [3.0, 0.1, 6.0]),
        (1, [5.0, 0.7, NAN]),
        (1, [7.0, 0.7]),
        (1, [float("inf"), None]),
        (1, None),
        (None, [100.0, 100.0, 100.0, 100.0]),
    ]
    vectors_df = create_local_df(
        spark,
        [{"label": label, "v": v} for label, v in vectors],
        "label int, v array<float>",
    )
    scores = profiling.anova_f_scores(
        profiling.explode_vectors(vectors_df, "v", ["label"]), "label"
    )
    assert collect_tuples(scores) == [(1, 4, 2, 8.0), (2, 4, 2, None), (3, 2, 1, None)]


def test_approximate_quartiles_stay_within_rank_error(spark):
    values_df = spark.range(200_001, numPartitions=7).selectExpr(
        "1 AS feature", "double(id * 7919 % 200001) AS value"
    )
    stats = profiling.describe_approximately(values_df).first()
    assert [stats.q1, stats.median_value, stats.q3] == pytest.approx(
        [50_000, 100_000, 150_000], abs=101
    )


@pytest.mark.parametrize(
    ("strategy", "fill"), list(zip(IMPUTE_STRATEGIES, [25 / 6, 2.5, 2.0, 1.0]))
)
def test_imputation_fills_null_and_nan_only(awkward, strategy, fill):
    imputed_df = Imputer.fit(awkward, ROLES.features, strategy).transform(
        awkward, count_as="n"
    )
    assert lengths(imputed_df) == pytest.approx([1, 1, 2, 3, 9, 9, fill, fill])
    assert [(row["absent"], row["n"]) for row in records(imputed_df, "id")] == [
        (None, 0)
    ] * 6 + [(None, 1)] * 2


def test_scalers_use_training_rows_only_and_do_not_clip(awkward):
    train_df = awkward.where("id IN (1, 3)")
    standardized_df = Scaler.fit(train_df, ROLES.features).transform(awkward)
    minmax_df = Scaler.fit(train_df, ROLES.features, "minmax").transform(awkward)
    assert lengths(standardized_df) == [-1, -1, 0, 1, 7, 7, None, None]
    assert lengths(minmax_df) == [0, 0, 0.5, 1, 4, 4, None, None]
    assert set(
        collect_tuples(standardized_df.union(minmax_df), "constant", "absent")
    ) == {(0.0, None)}


def test_rejects_unknown_scaling_method_and_impute_strategy(awkward):
    with pytest.raises(ValueError, match="method"):
        Scaler.fit(awkward, ROLES.features, "robust")
    with pytest.raises(ValueError, match="strategy"):
        Imputer.fit(awkward, ROLES.features, "zero")


def test_polynomial_terms_are_ordered_and_named_by_their_factors(spark):
    terms = PolynomialTerms.of(["a", "b"], degree=3, include_bias=True)
    assert terms.names == [
        "1",
        "a",
        "b",
        "a^2",
        "a b",
        "b^2",
        "a^3",
        "a^2 b",
        "a b^2",
        "b^3",
    ]
    (row,) = records(
        terms.transform(
            create_local_df(spark, [{"a": 2.0, "b": NAN}], "a double, b double")
        )
    )
    assert [row[name] for name in terms.names] == [
        1,
        2,
        None,
        4,
        None,
        None,
        8,
        None,
        None,
        None,
    ]
    assert len(PolynomialTerms.of(["a", "b", "c", "d"]).names) == 14


def test_feature_selector_ranks_undefined_scores_last_and_prefers_later_feature_on_tie(
    awkward,
):
    duplicate_features_df = awkward.selectExpr(
        "*", f"`{LENGTH_COLUMN}` AS twin", "constant AS flat"
    )
    features = [LENGTH_COLUMN, "constant", "twin", "flat"]
    assert FeatureSelector.fit(
        duplicate_features_df, features, ROLES.label, k=1
    ).kept == ["twin"]
    assert FeatureSelector.fit(
        duplicate_features_df, features, ROLES.label, k=3
    ).kept == [LENGTH_COLUMN, "twin", "flat"]


def test_labels_are_encoded_in_code_point_order_and_numeric_labels_pass_through(
    spark, awkward, as_on_a_cluster
):
    sorted_names = ["", " a", "B", "a", "é", "é", "～", "\U0001f33c"]
    names_df = create_local_df(
        spark,
        [{"name": name} for name in [*reversed(sorted_names), "a", None]],
        "name string",
    )
    assert dict(collect_tuples(encode_labels(names_df, "name", "code"))) == {
        None: None,
        **{name: i for i, name in enumerate(sorted_names)},
    }
    assert (
        encode_labels(awkward, ROLES.label, "code")
        .where("code <=> `the.label`")
        .count()
        == 8
    )


def test_reloaded_preprocessor_transforms_new_data_identically(spark, awkward, output):
    train_df = awkward.where("id < 6")
    test_df = awkward.where("id >= 6")
    preprocessor = prepare_features(train_df, test_df, ROLES, output, k=2)
    assert load_preprocessor(spark, output) == preprocessor
    assert all(
        preprocessor.selector.scores[name] for name in preprocessor.selector.kept
    )
    assert collect_tuples(OutputFolder(spark, output).latest("test")) == collect_tuples(
        load_preprocessor(spark, output).transform(test_df)
    )


def test_profile_dataset_rounds_summary_to_one_decimal(spark, awkward, output):
    profile = profile_dataset(awkward, [LENGTH_COLUMN], ROLES.label, output)
    assert_same_rows(
        collect_tuples(profile),
        [
            (0, LENGTH_COLUMN, 3, 3, 4 / 3, 1.0, 2.0),
            (1, LENGTH_COLUMN, 4, 3, 7.0, 3.0, 9.0),
        ],
    )
    summary = read_csv(spark, OutputFolder(spark, output).latest_path("summary"))
    assert collect_tuples(summary, "mean_value") == [(1.3,), (7.0,)]
