"""Tests for file listing in a landing directory with many subdirectories."""

from gustline.plans import tables
from gustline.plans.layers import ingest_bronze
from tests.builders import reading, write_csv
from tests.tasks import tasks_per_stage


def test_file_listing_does_not_launch_one_task_per_directory(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    num_loggers = 40 + 2 * spark.sparkContext.defaultParallelism
    landing_dir.mkdir()
    for logger_id in range(1, num_loggers + 1):
        write_csv(
            landing_dir / f"group_{logger_id}",
            "night.csv",
            [reading(0, turbine=logger_id)],
        )
    with tasks_per_stage(spark) as task_counts:
        row_counts = ingest_bronze(
            spark, warehouse.namespace, str(landing_dir), str(tmp_path / "progress")
        )
    assert row_counts == {tables.BRONZE: num_loggers}
    assert max(task_counts) < num_loggers
