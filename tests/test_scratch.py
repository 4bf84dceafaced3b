from unittest.mock import Mock

import pytest

from tillstar.scratch import new_scratch_path


def mock_cluster_session(scratch_dir):
    spark = Mock()
    spark.conf.get.return_value = scratch_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_under_shared_directory():
    spark = mock_cluster_session("hdfs:///shared/")
    first = new_scratch_path(spark, "work")
    second = new_scratch_path(spark, "work")
    assert first != second and first.startswith("hdfs:///shared/work-")


def test_cluster_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session(None), "work")
