"""Tests for quoted CSV handling, using Python's and Spark's CSV parsers as references."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from modelframes.functions.dialects import QUOTED
from modelframes.plans.batch_scoring import predict_uploads
from modelframes.plans.validation import validate_uploads
from modelframes.sources import csv_records
from modelframes.sources.output import OutputFolder
from modelframes.sources.tables import FEATURE_HEADERS
from modelframes.sources.uploads import Address, Uploads
from tests.made_up import make_registry_with_scorers
from tests.support import HEADER, timestamp_at_hour, settings, table, collect_tuples

VALID_ADDRESS = Address("sorter", 10)
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "0",
}


def to_csv_text(rows, **dialect) -> str:
    csv.writer(buffer := io.StringIO(), **dialect).writerows(rows)
    return buffer.getvalue()


def generate_edge_case_text(rng: random.Random) -> str:
    tokens = '"', '""', ",", "\n", "\r\n", "\n\n", " ", "é", "x", '",'
    return "".join(rng.choices(tokens, k=rng.randint(0, 9)))


def make_uploads_from_table(
    spark, data_csv: str, label_csv: str | None = None
) -> Uploads:
    row = {
        "batch_id": 1,
        "file_path": "in.csv",
        "received_at": timestamp_at_hour(0),
        "data_csv": data_csv,
        "label_csv": label_csv,
    }
    return Uploads.from_table(
        table(spark, "batch_files", [{**row, **vars(VALID_ADDRESS)}]), QUOTED
    )


def test_records_are_parsed_across_split_boundaries(spark, tmp_path):
    rng = random.Random(4)
    rows = [[generate_edge_case_text(rng) for _ in range(3)] for _ in range(150)] + [
        ["many\n" * 300, "", "end"]
    ] * 2
    raw_records = [
        to_csv_text(
            [row], quoting=csv.QUOTE_ALL, lineterminator=rng.choice(["\n", "\r\n\r\n"])
        )
        for row in rows
    ]
    raw_records += ['5" pot,plain,"a\nb"\n', 'x,y,odd"\n'] * 10
    rng.shuffle(raw_records)
    text = "".join(raw_records).rstrip()
    (tmp_path / "in.csv").write_bytes(text.encode())
    header, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))

    with settings(spark, SMALL_PARTITION_CONF):
        folder_uploads = Uploads.from_folder(
            spark, str(tmp_path / "in.csv"), dialect=QUOTED
        )
    for uploads in (folder_uploads, make_uploads_from_table(spark, text)):
        assert collect_tuples(uploads.files, "header", "n_lines") == [
            (header, len(expected))
        ]
        assert collect_tuples(
            uploads.lines.select("row_no", QUOTED.values(F.col("line")))
        ) == list(enumerate(expected, 1))


def test_predictions_preserve_input_values_and_reject_malformed_records(spark, output):
    rng = random.Random(5)
    header = ['say "a",\nthen b', *FEATURE_HEADERS.values(), "last"]
    valid_rows = [
        [
            generate_edge_case_text(rng),
            f" {1 + i % 2 * 8}",
            "0",
            "0.0",
            "0e0",
            generate_edge_case_text(rng),
        ]
        for i in range(40)
    ]
    text = to_csv_text([header, *valid_rows], quoting=csv.QUOTE_ALL)
    # Append intentionally malformed records.
    text += '"short",1\n"comma","1,5",0,0,0,x\nx,1,0,0,0,"open\nx,1,0,0,0,x'
    predict_uploads(
        make_uploads_from_table(spark, text), *make_registry_with_scorers(spark), output
    )

    (part_file,) = Path(output).glob("commit-*/predictions/*/*/part-*")
    output_header, *rows = csv.reader(
        io.StringIO(part_file.read_bytes().decode(), newline="")
    )
    assert output_header[2:-2] == header
    assert [row[2:-1] for row in rows] == [
        [*row, str(i % 2)] for i, row in enumerate(valid_rows)
    ]
    spark_df = spark.read.csv(
        str(part_file), multiLine=True, escape='"', lineSep="\n"
    ).fillna("")
    assert [list(row) for row in spark_df.collect()] == [output_header, *rows]
    rejected = collect_tuples(
        OutputFolder(spark, output).latest("rejected_lines"), "row_no", "reason"
    )
    assert rejected == [(41, "field_count"), (42, "bad_number"), (43, "open_quote")]


def test_unclosed_quote_does_not_merge_rest_of_file_into_one_record(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in.csv").write_text(
        f'{HEADER}\n1,0,0,0\n"' + (rest := "\n".join(["9,0,0,0"] * 200))
    )
    monkeypatch.setattr(csv_records, "_LONGEST_OVERHANG_BYTES", 500)
    with settings(spark, SMALL_PARTITION_CONF):
        lines = Uploads.from_folder(
            spark, str(tmp_path / "*.csv"), dialect=QUOTED
        ).lines
    row_numbers, (first_record, *fragments) = zip(
        *collect_tuples(lines, "row_no", "line")
    )
    assert (
        row_numbers == tuple(range(1, len(row_numbers) + 1))
        and max(map(len, fragments)) < 400
    )
    assert (first_record, "\n".join(fragments)) == ("1,0,0,0", f'"{rest}')


def test_quoted_headers_and_commas_require_quoted_dialect_but_not_line_merging(
    spark, tmp_path, output, monkeypatch
):
    rows = [["note", *FEATURE_HEADERS.values()], ["a, b", 9, 0, 0, 0]]
    (tmp_path / "in.csv").write_text(to_csv_text(rows, quoting=csv.QUOTE_NONNUMERIC))
    monkeypatch.delattr(csv_records, "_joined_lines")
    for options in ({}, {"dialect": QUOTED}):
        uploads = Uploads.from_folder(
            spark, str(tmp_path / "in.csv"), VALID_ADDRESS, **options
        )
        scored_df = predict_uploads(uploads, *make_registry_with_scorers(spark), output)
    assert collect_tuples(scored_df, "problem", "prediction") == [
        (None, 1),
        ("bad_header", None),
    ]
