from __future__ import annotations

import random
from itertools import accumulate
from pathlib import Path

from pyarrow import orc

from modelframes.llm.token_store import OrcLayout, read_token_store, write_token_store
from modelframes.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_token_ids,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, records, settings

VOCABULARY = "byte_bpe_50k.json"


def test_round_trip_is_sorted_by_id_across_files(spark, output, as_on_a_cluster):
    rng = random.Random(2)
    rows = [(7 * i, generate_prose(rng, rng.randint(1, 40))) for i in range(200)]
    rows += [*EDGE_CASE_ROWS, (3, generate_prose(rng, 50_000))]
    write_token_store(
        add_conflicting_columns(make_documents_df(spark, rows)),
        output,
        tokenizer_path(VOCABULARY),
        0,
    )

    actual = records(read_token_store(spark, output), "start")
    assert_same_rows(
        [(row["doc_id"], row["ids"]) for row in actual],
        [(i, reference_token_ids(VOCABULARY, t, 0)) for i, t in rows],
    )
    assert [row["doc_id"] for row in actual] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
    ]
    assert [row["start"] for row in actual] == list(
        accumulate((row["n_tokens"] for row in actual[:-1]), initial=0)
    )

    files = sorted(Path(output, "tokens").glob("part-*.orc"))
    pyarrow_ids = [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ]
    assert len(files) > 4 and pyarrow_ids == [row["ids"] for row in actual]


def test_file_count_scales_with_text_bytes(spark, output):
    rng = random.Random(4)
    rows = [(i, generate_prose(rng, 200)) for i in range(300)]
    layout = OrcLayout(
        file_text_bytes=sum(len(text.encode()) for _, text in rows) // 12
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(
            make_documents_df(spark, rows),
            output,
            tokenizer_path(VOCABULARY),
            0,
            layout,
        )

    ids_per_file = [
        orc.read_table(file)["ids"].to_pylist()
        for file in sorted(Path(output, "tokens").glob("part-*.orc"))
    ]
    expected = [reference_token_ids(VOCABULARY, text, 0) for _, text in rows]
    assert len(ids_per_file) == 13 and max(map(len, ids_per_file)) <= len(rows) / 12
    assert [ids for file_rows in ids_per_file for ids in file_rows] == expected
    starts = [
        row["start"] for row in records(read_token_store(spark, output), "doc_id")
    ]
    assert starts == list(accumulate(map(len, expected[:-1]), initial=0))


def test_point_lookup_skips_row_groups_using_indexes_and_bloom_filters(spark, output):
    rng = random.Random(3)
    rows = [(2 * i, generate_prose(rng, 12)) for i in range(6000)]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(
            make_documents_df(spark, rows),
            output,
            tokenizer_path(VOCABULARY),
            0,
            OrcLayout(stripe_bytes=2**16),
        )
    (file,) = Path(output, "tokens").glob("part-*.orc")
    assert orc.ORCFile(file).nstripes > 1 and orc.ORCFile(file).row_index_stride == 1000
    assert "EqualTo(doc_id,4444)" in get_executed_plan(
        read_token_store(spark, output).where("doc_id = 4444")
    )

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = spark.read.orc(str(file)).where(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(4444) <= 1000
    # This id is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(4445) == 0


def test_empty_input_writes_empty_store(spark, output):
    write_token_store(
        make_documents_df(spark, []), output, tokenizer_path(VOCABULARY), 0
    )
    assert read_token_store(spark, output).count() == 0
