"""Shared fixtures: one local Spark session, the test tables, and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from sellstar.sources.tables import TABLE_NAMES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    work = tempfile.mkdtemp(prefix="sellstar-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("sellstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield s


def _norm(v):
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, tables_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        p = table_path(tables_dir, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [c for c in rel.columns]
    assert [n.lower() for n in names] == [c.lower() for c in columns], (names, columns)
    return Counter(tuple(_norm(x) for x in r) for r in got)


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str) -> None:
    expected = duck_rows(sql, tables_dir, df.columns)
    actual = spark_rows(df)
    if expected != actual:
        missing = list((expected - actual).items())[:5]
        extra = list((actual - expected).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(expected.values())} expected, {sum(actual.values())} actual;"
            f" missing {missing}; extra {extra}"
        )
