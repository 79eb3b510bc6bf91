"""Tests for scratch directories and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from kilnhouse.session import (
    materialize,
    run_concurrently,
    scratch_folder,
    get_scratch_root,
)


def make_stub_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_root_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(make_stub_session("yarn", "hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert Path(get_scratch_root(make_stub_session("local[4]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn"))


def test_scratch_folder_is_deleted_on_exception(spark):
    with pytest.raises(KeyError), scratch_folder(spark, "test") as folder:
        assert materialize(spark.range(3), folder).count() == 3
        raise KeyError
    assert folder.startswith(get_scratch_root(spark))
    assert not Path(folder).exists()


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
