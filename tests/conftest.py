import os
import tempfile

import duckdb
import pytest

from corpusflow.session import get_spark

TABLES = (
    "transcript_files base_corpus matrix_docs term_weights vocabulary cluster_runs "
    "pages embeddings speech_docs speech_weights"
).split()


def data_dir(scale: str) -> str:
    """A folder of stored tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="corpusflow-tests-")
    session = get_spark(
        "local[4]",
        app_name="corpusflow-tests",
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)
