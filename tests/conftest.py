import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from storeroom.session import prepare_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="storeroom-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("storeroom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    prepare_session(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="storeroom-out-")
