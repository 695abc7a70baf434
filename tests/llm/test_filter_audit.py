from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelframes.llm import queries
from modelframes.llm.filter_audit import audit_filters
from modelframes.llm.filter_rules import RULES, evaluate_filter_rules, add_label_flags
from modelframes.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, add_conflicting_columns
from tests.support import assert_matches_sql, records, collect_tuples

FILTERS = ("mask", "n", "step", "kept")
SCHEMA = (
    f"part string, words bigint, {', '.join(f'{name} boolean' for name in FILTERS)}"
)


def simulate_filter_orders(
    rows: list[dict], orders: list[tuple[str, ...]]
) -> list[tuple]:
    results, total_removed = [], Counter()
    for part, order in itertools.product({row["part"] or "" for row in rows}, orders):
        remaining = part_rows = [row for row in rows if (row["part"] or "") == part]
        for step, name in enumerate(order, 1):
            removed, remaining = [row for row in remaining if row[name]], [
                row for row in remaining if not row[name]
            ]
            n_redundant = sum(
                bool(row[name]) and any(map(row.get, order[: step - 1]))
                for row in part_rows
            )
            n_unique = sum(
                [other for other in FILTERS if row[other]] == [name]
                for row in part_rows
            )
            words_removed = sum(row["words"] or 0 for row in removed)
            results.append(
                (
                    part,
                    list(order),
                    step,
                    name,
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    words_removed,
                )
            )
            total_removed[part, name] += len(removed)
    return sorted((*row, total_removed[row[0], row[3]]) for row in results)


@pytest.mark.parametrize(
    "orders", [None, [FILTERS, ("n", "kept", "mask", "step")]], ids=["all", "chosen"]
)
def test_audit_matches_simulation_of_each_filter_order(spark, orders):
    rng = random.Random(5)
    rows = [
        {
            "part": rng.choice(["en", "de", "", None]),
            "words": rng.choice([None, 3, 2**53 + 1]),
        }
        | {name: rng.choice([True, False, False, None]) for name in FILTERS}
        for _ in range(300)
    ]
    rows.append({"part": "flawless", "words": 1, **dict.fromkeys(FILTERS, False)})
    df = create_local_df(spark, rows, SCHEMA).repartition(3)
    failure_conditions = {name: F.col(name) for name in FILTERS}
    audit_df = audit_filters(
        df, failure_conditions, F.col("part"), {"words lost": F.col("words")}, orders
    )
    assert collect_tuples(audit_df) == simulate_filter_orders(
        rows, orders or list(itertools.permutations(FILTERS))
    )
    assert audit_filters(df.limit(0), failure_conditions).isEmpty()


def test_shapley_values_split_each_row_equally_among_failed_filters(spark):
    divisors = range(2, 10)
    audit_df = audit_filters(
        spark.range(5_000),
        {
            str(divisor): F.hash("id", F.lit(divisor)) % divisor == 0
            for divisor in divisors
        },
    )
    failure_flags = collect_tuples(
        spark.range(5_000).select(
            *[F.hash("id", F.lit(divisor)) % divisor == 0 for divisor in divisors]
        )
    )
    expected = [
        (str(divisor), sum(40_320 // sum(row) for row in failure_flags if row[i]))
        for i, divisor in enumerate(divisors)
    ]
    assert collect_tuples(audit_df.select("filter", "shapley").distinct()) == expected


@pytest.mark.parametrize(
    "n_filters, options",
    [(0, {}), (9, {}), (2, {"orders": [["0", "0"]]}), (2, {"tallies": {"kept": None}})],
)
def test_audit_rejects_invalid_filter_counts_and_options(spark, n_filters, options):
    with pytest.raises(ValueError):
        audit_filters(
            spark.range(1), {str(i): F.lit(True) for i in range(n_filters)}, **options
        )


def test_rules_handle_boundary_values_and_edge_case_rows(spark, as_on_a_cluster):
    def make_text(n_distinct: int, n_words: int) -> str:
        return "\x0b".join(f"w{i % n_distinct} x" for i in range(n_words))

    cases = {
        (1, make_text(80, 100)): [],
        (2, make_text(79, 100)): ["is_repetitive"],
        (3, make_text(99, 99)): ["is_short"],
        (4, "AÉÉ😀😀😀😀😀😀😀"): ["is_short"],
        (5, "A😀😀😀😀😀😀😀😀"): ["is_short", "is_shouting"],
        (6, make_text(300_000, 300_000) + "|"): ["has_symbols"],
        (7, make_text(80, 100)): ["is_copy"],
    }
    empty_duplicates = [(-4, ""), (None, None)]
    expected = [(row[0], tuple(failed_rules)) for row, failed_rules in cases.items()]
    expected += [
        (row[0], ("is_short", "is_copy") if row in empty_duplicates else ("is_short",))
        for row in EDGE_CASE_ROWS
    ]

    evaluated_df = evaluate_filter_rules(
        add_conflicting_columns(make_documents_df(spark, [*cases, *EDGE_CASE_ROWS])),
        F.col("digest"),
    )
    assert Counter(
        (row["doc_id"], tuple(filter(row.get, RULES))) for row in records(evaluated_df)
    ) == Counter(expected)
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 0), (2, 0), (3, None), (None, 1)],
        "doc_id bigint, good int",
    )
    assert collect_tuples(
        add_label_flags(evaluated_df, labels_df, "good").where("good"), "doc_id", "part"
    ) == [(1, "own digest")]


def test_filter_interactions_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.filter_interactions(spark, data_dir),
        queries.FILTER_INTERACTIONS_SQL,
        data_dir,
    )
