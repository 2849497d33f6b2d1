import pytest
from hypothesis import settings

from gustline.session import scoped_settings
from gustline.sources.scratch import BROADCAST_BYTES_SETTING

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the shuffle joins used for large corpora."""
    broadcast_limits = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, broadcast_limits):
        yield
