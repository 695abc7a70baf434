from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from modelframes.roles import MAX_CLASSES, collect_per_class
from modelframes.session import get_broadcast_threshold, materialize, get_shared_dir
from modelframes.sources.output import OutputFolder
from tests.support import settings


def test_materialize_checkpoints_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert materialized_df.count() == 5


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("10485760b", 10 << 20), ("2MB", 2 << 20), ("1g", 1 << 30), ("-1", -1)],
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_collect_per_class_rejects_too_many_classes(spark):
    with pytest.raises(ValueError, match="classes"):
        collect_per_class(spark.range(MAX_CLASSES + 1))


def test_writes_are_visible_only_after_commit(spark, output):
    folder = OutputFolder(spark, output)
    for n_rows in (2, 3):
        with folder.commit() as commit:
            commit.table("rows", spark.range(n_rows))
            assert len(folder.paths("rows")) == n_rows - 2
    assert (
        folder.latest("rows").count(),
        folder.appended("rows").count(),
        folder.latest("other"),
    ) == (3, 5, None)


def test_second_concurrent_commit_fails(spark, output):
    folder = OutputFolder(spark, output)
    with pytest.raises(OSError, match="Another job"), folder.commit(), folder.commit():
        pass
    assert folder.last_commit() == 1
