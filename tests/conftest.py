import os
import tempfile

import duckdb
import pytest

from ledgerlake.schemas import EXTRA_TABLE_DDL, TABLES
from ledgerlake.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in [*TABLES, *EXTRA_TABLE_DDL]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir()}/{t}.parquet')")
    yield con
    con.close()
