import os
import tempfile

import pytest

from linkloom.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("linkloom-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    })
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-test-checkpoints-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def plan(df) -> str:
    """The physical plan as Spark would start it."""
    return df._jdf.queryExecution().executedPlan().toString()
