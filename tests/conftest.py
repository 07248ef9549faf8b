import os
import tempfile

import pytest

from tidemark.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]",
        "tidemark-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.tidemark.lake.dir": f"{scratch}/lake",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_DIR}/odd"
