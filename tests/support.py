"""Shared test support: one local Spark session, DuckDB views over the test tables, comparisons."""

from __future__ import annotations

import math
from decimal import Decimal
import os
import tempfile

import duckdb
import pytest

from tessella.session import build_session

TABLES = ["image_index", "fetch_log", "image_files", "feature_rows", "label_rows",
          "model_weights", "worker_updates"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tessella-test-")
    session = build_session("local[8]", "tessella-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": work,
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con


def duck_views(con, data_dir: str) -> None:
    for t in TABLES:
        con.execute(f"create or replace view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return _norm(float(v)) if v != int(v) else int(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same_as_sql(spark_df, con, sql: str, data_dir: str):
    """The Spark result equals the SQL result as a multiset of rows (floats to 6 places)."""
    duck_views(con, data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    exp_records = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert set(cols) <= set(spark_df.columns), (cols, spark_df.columns)
    got = [r.asDict() for r in spark_df.select(*cols).collect()]
    a = rows_of(got, cols)
    b = rows_of(exp_records, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if a != b:
        diff = [x for x in a if x not in set(b)][:5]
        raise AssertionError(f"rows differ, e.g. {diff}")
