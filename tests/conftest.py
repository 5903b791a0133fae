"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from causerie.session import build_session

TABLES = ["message_log", "archive_rows", "guild_members", "stop_words", "sink_batches"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="causerie-tests",
                            extra_conf={"spark.ui.showConsoleProgress": "false",
                                        "spark.sql.streaming.stateStore.providerClass":
                                            "org.apache.spark.sql.execution.streaming.state."
                                            "HDFSBackedStateStoreProvider"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="causerie-test-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def tmp_folder(tmp_path):
    return str(tmp_path)


def duck(data_dir: str):
    """A DuckDB connection with the tables of ``data_dir`` as views."""
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalize(rows) -> list:
    """Rows as sortable tuples; timestamps as naive ISO text."""
    def norm(v):
        if isinstance(v, datetime.datetime):
            return v.replace(tzinfo=None).isoformat()
        return v
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
