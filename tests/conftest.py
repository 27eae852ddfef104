"""Shared fixtures: one local Spark session and the folders of feed tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and, when
present, ``odd``: a small copy of the tables with NULLs and repeated rows/keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import pytest
from pyspark.sql import Row, SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marketlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def table_folders(data_root: str) -> list[str]:
    """sf0.001 and, when it exists, the odd copy of the tables."""
    folders = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


def _canon(value):
    if isinstance(value, Row):
        return tuple(_canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(_canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def multiset(rows) -> Counter:
    """Rows (Spark Rows or tuples) as a multiset of comparable tuples."""
    return Counter(_canon(tuple(r)) for r in rows)


def assert_same_rows(actual, expected) -> None:
    a, e = multiset(actual), multiset(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
