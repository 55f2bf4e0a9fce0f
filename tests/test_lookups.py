"""The two-sided log, pseudonyms and the comparison of ingest paths, on made-up lines."""

from __future__ import annotations

import datetime as dt
import hmac
import os
import tempfile

from dnsflow.functions.pseudonyms import keyed_token
from dnsflow.operators import lookups
from dnsflow.operators.traces import path_comparison
from dnsflow.plans.lookups import ingest_lookup_log
from dnsflow.sources.topics import TOPIC_SCHEMA, TRACE_SCHEMA

AT = dt.datetime(2026, 3, 1)


def _line(epoch, side, name="www.example.com.", rest=""):
    return f"[{epoch}] resolver[1:0] {side}: 192.0.2.1 {name} A IN{rest}"


def _records(spark, values):
    return spark.createDataFrame([(0, k, AT, None, value) for k, value in enumerate(values)], TOPIC_SCHEMA)


def test_lines_are_events_or_quarantined(spark, scratch_dir):
    root = tempfile.mkdtemp(dir=scratch_dir)
    values = [_line(100, "query"), _line(101, "reply", rest=" NOERROR 0.5 0 214"), _line(101, "reply", rest=" NOERROR x 2 -1"),
              _line(100, "info"), _line("x", "query"), _line(101, "reply"), None]
    _records(spark, [*values]).write.parquet(os.path.join(root, "lookup_lines.parquet"))
    rows = sorted(tuple(r)[1:3] + tuple(r)[7:] for r in ingest_lookup_log(spark, root, os.path.join(root, "bad")).collect())
    assert rows == [(0, "query", None, None, None, None), (1, "reply", "NOERROR", 0.5, False, 214),
                    (2, "reply", "NOERROR", None, None, None)]
    bad = spark.read.parquet(os.path.join(root, "bad")).collect()
    assert sorted((r.src_offset, r.value) for r in bad if r.value) == [(k, values[k]) for k in (3, 4, 5)]
    assert len(bad) == 4


def test_replies_count_up_to_the_last_second(spark):
    code = " NOERROR 0.1 0 9"
    values = [_line(100, "query"), _line(105, "reply", "WWW.example.com.", code), _line(99, "query"), _line(106, "query")]
    left = lookups.unanswered(lookups.lookup_events(_records(spark, values)))
    assert sorted(r.epoch_seconds for r in left.collect()) == [99, 106]


def test_quantiles_of_latency_stay_within_their_bound(spark):
    latencies = [(k * 7919 % 1000) / 500 for k in range(1000)]
    values = [_line(100, "reply", rest=f" NOERROR {x} 0 9") for x in latencies] + [_line(100, "reply", rest=" NOERROR 9 1 9")]
    row = lookups.slow_zones(lookups.lookup_events(_records(spark, values))).first()
    assert (row.zone, row.n_replies, row.n_slow) == ("example.com", 1000, sum(x >= 1 for x in latencies))
    for q, value in ((0.5, row.p50), (0.95, row.p95)):
        assert value in latencies
        assert sum(x < value for x in latencies) / 1000 <= q + 0.01
        assert sum(x <= value for x in latencies) / 1000 >= q - 0.01


def test_tokens_are_keyed_hashes(spark):
    for secret in (b"made up for the test", b"long" * 40):
        df = spark.createDataFrame([("192.0.2.1",), ("fd3c::1",)], "ip string")
        for row in df.select("ip", keyed_token(df.ip, secret).alias("token")).collect():
            assert row.token == hmac.new(secret, row.ip.encode(), "sha256").hexdigest()


def test_paths_are_compared_line_by_line(spark):
    def bare(name="a.example."):
        return f"[100] resolver[1:0] info: 192.0.2.1 {name} A IN"

    def wrapped(name="a.example."):
        return '{"message":"%s"}' % bare(name)

    def shipped(name="a.example."):
        return ('{"@timestamp":"2026-03-01T00:00:00.000Z","msgType":"dns","syslog_hostname":"h",'
                '"message":"Mar  1 00:00:00 h resolver[1]: info: 192.0.2.1 %s A IN"}' % name)

    sent = [(0, "line", bare()), (0, "shipper", shipped()), (0, "wrapped", wrapped()), (0, "line", bare()), (0, "other", "x"),
            (1, "line", bare()), (1, "shipper", shipped()),
            (2, "line", bare()), (2, "shipper", shipped()), (2, "wrapped", "{"),
            (3, "line", bare("A.example.")), (3, "shipper", shipped()), (3, "wrapped", wrapped())]
    rows = [(0, k, AT, path, "h", line, value) for k, (line, path, value) in enumerate(sent)]
    found = path_comparison(spark.createDataFrame(rows + rows[:1], TRACE_SCHEMA)).orderBy("origin_line").collect()
    assert [tuple(r)[1:] for r in found] == [
        (0, 2, 1, 1, 1, "same"), (1, 1, 1, 0, 1, "lost"), (2, 1, 1, 1, 1, "rejected"), (3, 1, 1, 1, 2, "differs")]
