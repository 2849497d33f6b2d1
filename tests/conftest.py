import os
from pathlib import Path

import pytest

from gustline.queries.inputs import create_temp_warehouse
from gustline.series import TASK_ROWS_SETTING
from gustline.session import build_session, scoped_settings
from gustline.sources.scratch import CHECKPOINT_SETTING
from tests.odd_fleet import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Disable _SUCCESS markers, as many clusters do, so jobs cannot depend on them.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Task startup overhead dominates on inputs this small.
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def get_sample_dataset_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return get_sample_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dataset() -> str:
    return get_sample_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(params=["whole", "sliced"])
def both_routes(request, spark):
    """Run a test with whole series per task, and again with all but the shortest series sliced."""
    with scoped_settings(
        spark, {TASK_ROWS_SETTING: "3"} if request.param == "sliced" else {}
    ):
        yield


@pytest.fixture
def warehouse(spark):
    return create_temp_warehouse(spark)
