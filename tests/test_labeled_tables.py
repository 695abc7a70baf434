"""Tests for preparing arbitrary labeled tables for training."""

from __future__ import annotations

import pytest

from modelframes.session import create_local_df
from modelframes.sources.labeled import LabeledTable
from tests.support import NAN, collect_tuples


def make_labeled_df(spark, labels, label_type):
    rows = [
        {"key": i, "note": "x", "size": 1.0, "kind": label}
        for i, label in enumerate(labels)
    ]
    return create_local_df(
        spark, rows, f"key int, note string, size double, kind {label_type}"
    )


def test_integer_valued_labels_are_not_reencoded(spark):
    table = LabeledTable.of(
        make_labeled_df(spark, [10.0, 2.0, NAN, None], "double"), row_id="key"
    )
    assert table.roles.features == ("size",)
    assert collect_tuples(table.rows, "key", "kind") == [
        (0, 10),
        (1, 2),
        (2, None),
        (3, None),
    ]
    assert collect_tuples(table.classes) == [(2, "2"), (10, "10")]


def test_string_labels_are_encoded_and_duplicate_rows_get_unique_ids(spark):
    table = LabeledTable.of(
        make_labeled_df(spark, ["rose", "Rose", None, "rose"], "string").drop("key")
    )
    assert collect_tuples(table.rows, "kind") == [(None,), (0,), (1,), (1,)]
    assert collect_tuples(table.classes) == [(0, "Rose"), (1, "rose")]
    assert len(set(collect_tuples(table.rows, table.roles.id))) == 4


def test_error_message_names_unknown_columns(spark):
    with pytest.raises(ValueError, match="weight"):
        LabeledTable.of(make_labeled_df(spark, [1], "int"), features=["size", "weight"])
