"""Tests for checkpoint directory selection and materialization of intermediate results."""

from unittest.mock import Mock

import pytest

from pagesift.scratch import CHECKPOINT_SETTING, materialize, get_scratch_dir


def mock_cluster_session(**settings):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session(**{CHECKPOINT_SETTING: "hdfs:///shared"})
    get_scratch_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_dir(mock_cluster_session())


def test_materialized_dataframe_is_computed_once(spark):
    materialized_df = materialize(
        spark.range(1).selectExpr("reflect('java.lang.System', 'nanoTime')")
    )
    assert materialized_df.collect() == materialized_df.selectExpr("*").collect()
