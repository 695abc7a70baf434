"""End-to-end CLI tests of the model lifecycle, using synthetic files with custom columns and classes."""

from __future__ import annotations

import json
import shlex

import pytest

from modelframes import cli
from tests.support import table, collect_tuples

FEATURES = "--features 'width (mm)' height"


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    """Write the input CSVs to a temp directory. Fruit wider than 50 are melons (class 1); the rest are limes (0)."""
    folder = tmp_path_factory.mktemp("orchard")
    fruit = [(width, width % 7) for width in (*range(40), *range(60, 100))]
    lines_by_file = {
        "sound.csv": [
            "width (mm),height,kind",
            *(f"{w},{h},{'melon' if w > 50 else 'lime'}" for w, h in fruit),
        ],
        "mislabeled.csv": [
            "width (mm),height,kind",
            *(f"{w},{h},{'melon' if w % 2 else 'lime'}" for w, h in fruit),
        ],
        "checked.csv": [
            "height,width (mm),class",
            *(f"{h},{w},{int(w > 50)}" for w, h in fruit),
        ],
        "new.csv": ["crate,height,width (mm)", "a,1,90", "b,1,wide", "c,2,10"],
        "new_labels.csv": ["class", "1", "1", "1"],
    }
    for name, lines in lines_by_file.items():
        (folder / name).write_text("\n".join(lines))
    return folder


@pytest.fixture(scope="module")
def run(spark, home):
    return lambda command: cli.run(
        shlex.split(f"--workspace {home}/work --show 0 {command}")
    )


@pytest.fixture(scope="module")
def trained(run, home):
    """Train and register two forests: version 1 (Production) on mislabeled data, version 2 (Staging) on clean data."""
    mislabeled_run, clean_run = (
        run(f"train --input {home}/{name}.csv --trees 15").first()
        for name in ("mislabeled", "sound")
    )
    run(
        f"register --model-name fruit --run-id {mislabeled_run.run_id} --stage Production"
    )
    run(
        f"register --model-name fruit --run-id {clean_run.run_id} --stage Staging --tags team=north --description Sound"
    )
    return mislabeled_run, clean_run


def test_commands_print_help(capsys):
    for args in (["--help"], ["tune", "--help"], ["watch-log", "--help"]):
        with pytest.raises(SystemExit, match="0"):
            cli.run(args)
    assert "--search-type {grid,random,both}" in capsys.readouterr().out


def test_explore_reports_class_names_for_string_labels(run, home):
    profile_df = run(f"explore --input {home}/sound.csv").where(
        "feature = 'width (mm)'"
    )
    assert collect_tuples(profile_df, "kind", "class_name", "mean_value") == [
        (0, "lime", 19.5),
        (1, "melon", 79.5),
    ]
