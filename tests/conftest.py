import os
import tempfile

import pytest

from cadastra.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "cadastra-tests", master="local[4]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                    "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}",
                    "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.sql.session.timeZone": "UTC"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(df):
    return [tuple(r) for r in df.collect()]
