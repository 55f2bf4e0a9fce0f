"""Each report with reference SQL, run by Spark, equals its reference SQL run by DuckDB.

Both sides read the same parquet tables; rows are compared as multisets
after normalising timestamps to naive UTC and rounding floats.
"""

from __future__ import annotations

import datetime as dt
import decimal
import inspect
import os
from collections import Counter
from functools import partial

import duckdb
import pytest

from dnsflow.plans import envelopes, exports, lookups, reference_sql, resolver, topics

TABLES = ("resolver_lines", "keyed_records", "shipper_records", "wrapped_records", "counter_increments", "lookup_lines")


def _norm(value):
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _spark_rows(df):
    return list(df.columns), [tuple(_norm(v) for v in row) for row in df.collect()]


REPORTS = sorted(reference_sql.all_sql())
MODULES = (resolver, envelopes, topics, exports, lookups)


def _plan(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            # The statements skip bad records; the jobs stop at them by default.
            skips = "on_error" in inspect.signature(fn).parameters
            return partial(fn, on_error="drop") if skips else fn
    return None


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    expected_cols, expected = _duckdb_rows(folder, reference_sql.report_sql(name))
    actual_cols, actual = _spark_rows(_plan(name)(spark, folder))
    assert actual_cols == expected_cols
    assert Counter(actual) == Counter(expected)


def test_every_report_has_a_plan():
    for name in REPORTS:
        assert _plan(name) is not None, name
