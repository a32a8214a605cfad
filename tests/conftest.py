import os
import time

import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder that holds the test table folders")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sparkfit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(shared))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables(spark, tmp_path_factory) -> str:
    """A folder with made-up samples of two drives over two straight roads, and their patches."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.range(600).selectExpr(
        "id AS sample_id", "7340032000000001 + id % 2 AS patch_id", "id DIV 2 % 2 AS drive_id", "cast(id AS int) AS seq",
        "timestamp_seconds(1772409600 + id) AS capture_ts", "timestamp_seconds(1772413200 + id) AS ingest_ts",
        "id % 97 - 48D AS x", "(id % 97 - 48D) * 0.5 + id % 7 AS y", "'radar' AS sensor", "1F AS quality", "'' AS meta",
    ).write.parquet(f"{folder}/road_samples.parquet")
    spark.range(2).selectExpr("7340032000000001 + id AS patch_id").write.parquet(f"{folder}/patches.parquet")
    return folder
