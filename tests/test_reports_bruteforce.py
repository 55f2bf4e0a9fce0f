"""Ordered and graph reports checked against plain-Python versions.

The events are made up for the test: a few clients with bursts, pauses of
exactly the session gap and one second more, lines in the same second and
sessions that cross midnight, plus random traffic from a fixed seed.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dnsflow.operators import events as ev
from dnsflow.operators import graph, reports
from dnsflow.operators.sequence import with_previous

GAP = 1800
DAY = 86400
T0 = 1_700_000_000 - 1_700_000_000 % DAY  # a UTC midnight


def _events():
    rows = []
    # Client a: same-second lines, a pause of exactly GAP (same session), then GAP + 1 (new one).
    for t, name in [(T0 + 10, "x"), (T0 + 10, "y"), (T0 + 10, "x"), (T0 + 10 + GAP, "z"),
                    (T0 + 10 + 2 * GAP + 1, "x")]:
        rows.append(("a", t, name))
    # Client b: a session across midnight, then one after a long pause.
    for t in [T0 + DAY - 60, T0 + DAY + 30, T0 + DAY + 600, T0 + 3 * DAY]:
        rows.append(("b", t, "n%d" % (t % 3)))
    rng = random.Random(7)
    for _ in range(600):
        client = "c%d" % rng.randrange(12)
        rows.append((client, T0 + rng.randrange(4 * DAY), "h%d" % rng.randrange(40)))
    # A client whose names link two otherwise separate groups.
    rows += [("d1", T0, "only-d"), ("d2", T0, "only-d"), ("d2", T0, "bridge"), ("d3", T0, "bridge")]
    return rows


def _utc(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def _sessions_by_hand(rows):
    by_client = defaultdict(list)
    for client, t, name in rows:
        by_client[client].append((t, name))
    out = set()
    for client, lines in by_client.items():
        lines.sort()
        start, end, n, names = None, None, 0, set()
        for t, name in lines:
            if start is not None and t - end > GAP:
                out.add((client, _utc(start), _utc(end), n, len(names)))
                start, n, names = None, 0, set()
            if start is None:
                start = t
            end, n = t, n + 1
            names.add(name)
        out.add((client, _utc(start), _utc(end), n, len(names)))
    return out


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(_events(), "client_ip STRING, epoch_seconds BIGINT, query_name STRING")


def test_sessions(events):
    got = {tuple(r) for r in reports.sessions(events, GAP).collect()}
    assert got == _sessions_by_hand(_events())


def test_burst_windows(events):
    width, step, min_lines = 300, 60, 3
    rows = _events()
    want = set()
    starts = {(c, (t // step - k) * step) for c, t, _ in rows for k in range(width // step)}
    for client, start in starts:
        n = sum(1 for c, t, _ in rows if c == client and start <= t < start + width)
        if n >= min_lines:
            want.add((client, _utc(start), _utc(start + width), n))
    got = {tuple(r) for r in reports.burst_windows(events, width, step, min_lines).collect()}
    assert got == want


def test_components(events):
    rows = _events()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for client, _, name in rows:
        parent[find(("c", client))] = find(("n", name))
    groups = defaultdict(lambda: (set(), set()))
    for client, _, name in rows:
        root = find(("c", client))
        groups[root][0].add(client)
        groups[root][1].add(name)
    want = set()
    for clients, names in groups.values():
        for client in clients:
            want.add((client, min(clients), len(clients), len(names)))
    got = {tuple(r) for r in graph.components(events.select("client_ip", "query_name")).collect()}
    assert got == want
    assert ("d1", "d1", 3, 2) in got


def test_versions_across_buckets(spark):
    """Messages made up for the test; one key has most writes, in many buckets."""
    rng = random.Random(5)
    writes = [(p, o, "hot" if rng.random() < 0.7 else f"k{rng.randrange(9)}", rng.choice("ab"))
              for p in range(2) for o in range(150)]
    expected, last, count = {}, {}, {}
    for p, o, key, message in writes:
        if last.get(key) != message:
            count[key] = count.get(key, 0) + 1
            expected[p, o] = (key, count[key], message)
        last[key] = message
    df = spark.createDataFrame(writes, "src_partition INT, src_offset BIGINT, row_key STRING, message STRING")
    df = df.withColumn("ingest_time", F.timestamp_seconds("src_offset"))
    rows = ev.message_versions(df, bucket=4).collect()
    assert len(rows) == len(expected)
    assert {(r.src_partition, r.src_offset): (r.row_key, r.version, r.message) for r in rows} == expected
    assert {(r.row_key, r.version) for r in rows if r.is_current} == set(count.items())


def test_tasks_of_version_history_hold_few_sorts(spark):
    """Each sort and each union adds the memory of another pass to a task."""
    df = spark.range(9).selectExpr("0 AS src_partition", "id AS src_offset", "timestamp_seconds(id) AS ingest_time",
                                   "'k' AS row_key", "string(id) AS message")
    previous = with_previous(df, ["row_key"], ["src_partition"], ["src_offset"], ["message"])
    for frame, sorts in ((ev.message_versions(df), 5), (previous, 5)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Sort [") <= sorts and "Union" not in plan


def test_version_history_reads_its_writes_once(spark, tmp_path):
    """Messages made up for the test; writes without a key have no history."""
    rows = [(0, 1, "k", "a"), (0, 2, None, "b"), (0, 3, "k", "a"), (0, 4, "k", "b"), (1, 1, "k", "b"), (1, 2, "k", "")]
    df = spark.createDataFrame(rows, "src_partition INT, src_offset BIGINT, row_key STRING, message STRING")
    df.withColumn("ingest_time", F.timestamp_seconds("src_offset")).write.parquet(f"{tmp_path}/writes")
    versions = ev.message_versions(spark.read.parquet(f"{tmp_path}/writes").distinct(), bucket=2)
    assert sorted((r.version, r.src_partition, r.src_offset, r.is_current) for r in versions.collect()) == [
        (1, 0, 1, False), (2, 0, 4, False), (3, 1, 2, True)]
    ran = versions._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 1
