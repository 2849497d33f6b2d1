"""Tests for scratch folder location, scoped cleanup and size-based broadcasting of lookup tables."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gustline.series import Series
from gustline.session import run_concurrently, scoped_settings
from gustline.sources.scratch import (
    BROADCAST_BYTES_SETTING,
    CHECKPOINT_SETTING,
    lookup_table,
    create_scratch_folder,
    scratch_scope,
)
from tests.comparison import get_query_plan

# Spark core configs can normally only be set at application startup.
ALLOW_CORE_SETTINGS_CONF = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}


def new_folder(spark) -> Path:
    return Path(urlparse(create_scratch_folder(spark, "test")).path)


def test_scratch_folder_is_created_in_configured_checkpoint_dir(spark, tmp_path):
    checkpoint_conf = {CHECKPOINT_SETTING: str(tmp_path)}
    with scoped_settings(spark, ALLOW_CORE_SETTINGS_CONF), scoped_settings(
        spark, checkpoint_conf
    ):
        assert new_folder(spark).parent == tmp_path


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(mock_spark, "test")
    # Series.of fails fast, even before any turbine has enough rows to need the scratch folder.
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        Series.of(mock.Mock(sparkSession=mock_spark))


def test_scratch_scope_removes_only_its_own_folders_on_failure(spark):
    unscoped_folder = new_folder(spark)
    with pytest.raises(ZeroDivisionError), scratch_scope():
        scoped_folders = [
            new_folder(spark),
            *run_concurrently(spark, [lambda: new_folder(spark)]),
        ]
        assert all(folder.exists() for folder in scoped_folders)
        raise ZeroDivisionError
    assert unscoped_folder.exists()
    assert not any(folder.exists() for folder in scoped_folders)


@pytest.mark.parametrize(
    ("rows", "text_length", "is_broadcast"),
    [(10, 1, True), (1000, 1, False), (10, 5000, False)],
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, rows, text_length, is_broadcast
):
    settings = {
        BROADCAST_BYTES_SETTING: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings):
        lookup_df = lookup_table(
            spark.range(rows).withColumn("text", F.lit("x" * text_length))
        )
        assert (
            "BroadcastHashJoin" in get_query_plan(spark.range(5).join(lookup_df, "id"))
        ) == is_broadcast


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    skewed_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=6).select(
        skewed_key, F.xxhash64("id")
    )
    with scoped_settings(spark, settings):
        joined_df = skewed_df.join(
            lookup_table(skewed_df.groupBy("key").count()), "key", "left"
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df)
