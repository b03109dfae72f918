import os
import tempfile

import pytest

from trendline.session import build_session

TABLES = ["daily_top_videos", "channel_info", "video_categories", "chart_responses",
          "channel_responses", "category_responses", "post_receipts", "upload_receipts"]


def data_dir(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="trendline-tests-")
    session = build_session(
        "trendline-tests", master="local[4]", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": os.path.join(work, "checkpoints"),
                    "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="trendline-run-")
