"""Test that scratch folders use storage shared by all executors and that cleanup removes nothing else."""

from types import SimpleNamespace

import pytest

from wardlink.errors import ConfigurationError
from wardlink.sources import storage
from wardlink.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert (
        get_checkpoint_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    assert create_scratch_folder(spark).startswith(get_checkpoint_folder(spark))


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_cluster_session({}))


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_dir = create_scratch_folder(spark)
    with scratch_scope():
        inner_dir = create_scratch_folder(spark)
        assert storage.exists(spark, inner_dir)
    assert not storage.exists(spark, inner_dir)
    assert storage.exists(spark, outer_dir)
