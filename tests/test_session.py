from unittest.mock import Mock

import pytest

from shopsignal.session import materialize, new_scratch_path


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    context = spark.sparkContext
    context.master = master
    context.getCheckpointDir.return_value = None

    def set_checkpoint_dir(path):
        context.getCheckpointDir.return_value = path

    context.setCheckpointDir.side_effect = set_checkpoint_dir
    return spark


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    spark = make_session("yarn", "hdfs://shared/checkpoints/")
    first = new_scratch_path(spark, "a")
    second = new_scratch_path(spark, "a")
    assert first != second
    assert first.startswith("hdfs://shared/checkpoints/a-")
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_session(master), "a")


def test_local_mode_falls_back_to_temp_dir():
    assert "shopsignal-" in new_scratch_path(make_session("local[2]"), "a")


def test_materialized_rows_are_read_from_files(spark):
    df = materialize(spark.range(5).selectExpr("id", "rand() AS value"))
    assert df.inputFiles()
    assert df.count() == 5
