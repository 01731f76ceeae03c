"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from tickframe.session import build_session


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tickframe-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tickframe-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(tables_root(), "sf0.001")


def normalize(rows) -> list[tuple]:
    """Rows as comparable tuples: bytes for binary, naive UTC times, sorted."""
    out = []
    for row in rows:
        values = []
        for v in row:
            if isinstance(v, (bytes, bytearray, memoryview)):
                v = bytes(v)
            elif hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None) - (v.utcoffset() or v - v)
            elif isinstance(v, float) and v.is_integer():
                v = Decimal(int(v))
            values.append(v)
        out.append(tuple(values))
    return sorted(out, key=repr)


def duckdb_rows(tables_dir: str, statement: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(statement).fetchall()


def trades_frame(spark, rows):
    """A trades DataFrame from ``(seq, ts_ms, price, quantity)`` tuples of instrument 1."""
    data = [(seq, ts, 0, 1, "BUY", Decimal(str(price)), Decimal(str(qty))) for seq, ts, price, qty in rows]
    return spark.createDataFrame(data, "seq long, ts_ms long, order_id long, instrument_id int, side string, "
                                       "price decimal(18,2), quantity decimal(18,0)")
