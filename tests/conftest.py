"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import build_session

TABLES = ["access_log", "ip_rules", "order_records", "device_messages", "equipment_ops", "call_records",
          "usage_lines", "app_catalog", "wide_cells", "cell_mutations", "member_docs", "wine_samples",
          "documents", "customer", "orders", "region", "nation"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, "tessera-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-tests-"))
    yield session


@pytest.fixture(scope="session")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_base():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck(base):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con
