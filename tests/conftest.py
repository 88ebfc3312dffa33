import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession
from table_folders import data_dir

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aeroframe-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("aeroframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="aeroframe-run-")


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_folder():
    return os.path.join(data_dir(), "odd")
