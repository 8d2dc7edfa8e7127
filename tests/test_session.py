"""Tests for the shared checkpoint directory and concurrent execution."""

from unittest.mock import Mock

import pytest

from tests.support import settings
from tillhouse.session import run_concurrently, get_shared_folder


def cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
    assert get_shared_folder(spark) == get_shared_folder(spark)
    session = cluster_session("hdfs:///shared/work")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/work")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session(None))


def test_file_listing_parallelism_is_capped(spark, tmp_path):
    sc = spark.sparkContext
    folders = [tmp_path / str(n) for n in range(40 * sc.defaultParallelism)]
    for folder in folders:
        folder.mkdir()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        with settings(
            spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"}
        ):
            spark.read.schema("id int").parquet(*map(str, folders))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == max(sc.defaultParallelism, 8)


def test_run_concurrently_finishes_remaining_items_after_failure(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda divisor: finished.append(6 // divisor), [0, 1, 2], at_once=1
        )
    assert finished == [6, 3]
