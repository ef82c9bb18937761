import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("newsframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def feed_frame(spark, values, received_at=None):
    """A feed_lines table from raw line texts; line ids 1..n in one file."""
    import datetime as dt

    from newsframe.sources.tables import FEED_LINES

    ts = received_at or dt.datetime(2022, 1, 2, 3, 4, 5)
    rows = [(i + 1, "incoming/test/batch-000001.jsonl", i + 1, ts, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_LINES)
