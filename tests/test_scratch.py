from types import SimpleNamespace

import pytest

from reelscore.scratch import (
    LOCAL_DIR_ENV_VAR,
    checkpoint,
    new_scratch_path,
    get_shared_dir,
    stage,
)


def make_session_stub(master: str, conf: dict):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_shared_dir_is_read_from_session_config():
    spark, checkpoint_dirs = make_session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(spark)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_stub(master, {})[0])


def test_local_mode_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    spark, _ = make_session_stub(
        "local[2]", {"spark.sql.warehouse.dir": "file:/data/warehouse"}
    )
    monkeypatch.setenv(LOCAL_DIR_ENV_VAR, "/data/scratch")
    assert get_shared_dir(spark) == "/data/scratch"
    monkeypatch.delenv(LOCAL_DIR_ENV_VAR)
    assert get_shared_dir(spark) == "file:/data/warehouse/_scratch"


def test_intermediate_results_are_written_to_shared_dir(spark):
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )
    lineage = checkpoint(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
