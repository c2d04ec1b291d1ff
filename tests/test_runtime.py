from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from spanloom.runtime.scratch import (
    LoopState,
    shared_folder,
    stage,
    stage_and_count,
    transient_scratch,
)
from spanloom.runtime.session import overridden
from spanloom.runtime.sizing import broadcast_if_small, collect_bounded


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )
    assert Path(shared_folder(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))


def test_transient_scratch_deletes_only_files_staged_in_its_scope(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]

    staged_df, even_count = stage_and_count(spark.range(5), "numbers", "id % 2 = 0")
    with transient_scratch(spark):
        temp_paths = get_input_paths(stage(staged_df, "copy"))
    assert even_count == 3 and staged_df.count() == 5
    assert temp_paths and not any(path.exists() for path in temp_paths)


def test_loop_state_retains_only_latest_iteration(spark):
    state = LoopState("numbers")
    first_df, _ = state.advance(spark.range(4))
    first_paths = [Path(uri.removeprefix("file:")) for uri in first_df.inputFiles()]
    second_df, count = state.advance(first_df.filter("id > 0"))
    assert count == second_df.count() == 3 and not any(
        path.exists() for path in first_paths
    )


def test_row_limits_are_checked_before_collect_or_broadcast(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, 9) is df
    assert broadcast_if_small(df, 10) is not df
    with pytest.raises(ValueError, match="at most 9 numbers"):
        collect_bounded(df, 9, "numbers")


def test_overlapping_overrides_restore_original_config(spark):
    conf_key = "spanloom.test.overlapping"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(overridden(spark, {conf_key: "first"}))
        second.enter_context(overridden(spark, {conf_key: "second"}))
        first.close()
        assert spark.conf.get(conf_key, None) == "second"
    assert spark.conf.get(conf_key, None) is None
