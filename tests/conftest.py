"""Shared fixtures: one local Spark session, the sample tables and a DuckDB checker."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="quarry-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("quarry-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    """The sf0.01 tables."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    """Tables with nulls, repeated rows and repeated keys."""
    return f"{data_root}/odd"


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False):
    """The DataFrame equals the SQL's result (as a bag, or as a sequence)."""
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in duck_rows(tables_dir, sql)]
    if ordered:
        assert got == want
    else:
        assert as_bag(got) == as_bag(want)
    return got
