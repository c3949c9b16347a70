"""Shared fixtures: one local Spark session, the test tables, and DuckDB views over them."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from helpers import data_root
from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", 4, "tessera-tests")


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


