"""Helpers to compare Spark results with DuckDB results and to build inputs."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import duckdb
import pandas as pd
import pytest

TABLES = ["packet_lines", "packet_lengths", "capture_files", "sensors", "flow_history"]
EPOCH = datetime(2026, 5, 4, tzinfo=timezone.utc)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if hasattr(v, "__len__")
                              and not isinstance(v, str) else v)
    df = df.astype({c: "float64" for c in df.columns
                    if str(df[c].dtype) in ("int64", "Int64", "int32", "Int32")})
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns),
                                                               list(expected.columns))
    expected = expected[list(got.columns)]
    pd.testing.assert_frame_equal(normalise(got), normalise(expected), check_dtype=False)


def at(ms: float) -> datetime:
    """A capture time ``ms`` milliseconds into the test day."""
    return EPOCH + timedelta(milliseconds=ms)


LINE_SCHEMA = "capture_file string, line_no long, ts timestamp, received_at timestamp, line string"


def lines_frame(spark, rows):
    """Packet lines from ``(capture_file, line_no, ts, received_at, line)`` tuples."""
    return spark.createDataFrame(rows, LINE_SCHEMA)


def packets_from_flows(spark, flows_at):
    """Valid lines for ``[(flow_letter, ms), ...]``, one file, in the given order."""
    rows = []
    for i, (flow, ms) in enumerate(flows_at):
        line = f"TCP 10.0.0.{ord(flow)} 4000 192.0.2.1 443"
        rows.append(("f", i + 1, at(ms), at(ms), line))
    return lines_frame(spark, rows)


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (which must be set)."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path
