"""Shared fixtures: one local Spark session, the data folders, and a DuckDB comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "ratings", "titles", "video_metrics", "graph_lines", "node_names", "people",
    "weather", "purchases", "book_lines", "posts", "events",
)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root: Path) -> str:
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield session
    session.stop()


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    frame = con.execute(sql).df()
    con.close()
    return frame


def _normalise(frame: pd.DataFrame) -> list[tuple]:
    def cell(v):
        if v is None:
            return None
        if isinstance(v, decimal.Decimal):
            v = float(v)
        if isinstance(v, float):
            if math.isnan(v):
                return None
            if v.is_integer() and abs(v) < 2**53:
                return int(v)
            return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
        if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
            return datetime.datetime(v.year, v.month, v.day)
        if isinstance(v, pd.Timestamp):
            if v.tzinfo is not None:
                v = v.tz_convert("UTC").tz_localize(None)
            return v.to_pydatetime()
        if hasattr(v, "item") and not isinstance(v, (str, bytes)):
            try:
                return cell(v.item())
            except (ValueError, AttributeError):
                pass
        if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
            return tuple(cell(x) for x in list(v))
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
        return v

    rows = [tuple(cell(v) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def spark_rows(df: DataFrame) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(actual: DataFrame | pd.DataFrame, expected: pd.DataFrame,
                     rel: float = 1e-9) -> None:
    """Multiset equality of two results, column by column in order, floats within ``rel``."""
    got = spark_rows(actual) if isinstance(actual, DataFrame) else actual
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _normalise(got), _normalise(expected)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
