"""Tests for session configuration and the shared checkpoint directory."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from motelake.session import (
    checkpoint,
    rebind_to_session,
    configure_session,
    create_scratch_dir,
    clone_session,
    run_concurrently,
    written,
)


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    """Return a mock session for a 1,000-core cluster, with its configuration backed by ``settings``."""
    context = Mock(
        master="yarn",
        defaultParallelism=1000,
        **{"getCheckpointDir.return_value": None},
    )
    return Mock(
        sparkContext=context, conf=Mock(get=settings.get, set=settings.__setitem__)
    )


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    paths = [create_scratch_dir(spark, "test"), *written(spark.range(3)).inputFiles()]
    assert all(
        spark.sparkContext.getCheckpointDir().removeprefix("file:") in path
        for path in paths
    )


def test_checkpoint_on_cluster_requires_configured_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint(Mock(sparkSession=mock_cluster_session({})))
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    checkpoint(Mock(sparkSession=session))
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    ("settings", "expected"),
    [({}, "3000"), ({"spark.sql.shuffle.partitions": "7"}, "7")],
)
def test_shuffle_partitions_scale_with_cluster_unless_overridden(settings, expected):
    configure_session(mock_cluster_session(settings))
    assert settings["spark.sql.shuffle.partitions"] == expected


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_dataframe_rebinds_to_cloned_session_with_isolated_config(spark, configure):
    inherited_key = "spark.sql.shuffle.partitions"
    override_key = "spark.sql.files.maxRecordsPerFile"
    configure({inherited_key: "5"})
    rebound_df = rebind_to_session(
        spark.range(3), clone_session(spark, {override_key: "7"})
    )
    assert [
        rebound_df.sparkSession.conf.get(key) for key in (inherited_key, override_key)
    ] == ["5", "7"]
    assert spark.conf.get(override_key, None) is None
    assert [row.id for row in rebound_df.collect()] == [0, 1, 2]
