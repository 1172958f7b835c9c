import os
from pathlib import Path

import pytest

from tests.rough_data import write_dirty_snapshot
from triplake.session import create_session_builder
from triplake.sources.lake import Lake

# The tests run thousands of tiny jobs, so tune for startup overhead rather than throughput.
TEST_SPARK_CONF = {
    "spark.default.parallelism": "2",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        create_session_builder("triplake-tests")
        # Allow one task retry to mimic cluster behavior.
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=TEST_SPARK_CONF)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # A large, fractional UTC offset with DST exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_snapshot(tmp_path_factory):
    return write_dirty_snapshot(tmp_path_factory.mktemp("rough"), seed=7)


@pytest.fixture
def lake(spark):
    return Lake.sandbox(spark)
