"""Hand-written records with their expected verdicts and fields.

Every line and envelope below is made up for the test.  The cases cover the
positional rules of the counting job (brackets, colon and dot removed by
position without validation, leading and inner empty tokens that shift the
fields), the envelope checks of the keyed and shipper jobs, and the counter
and event-table results built from them.
"""

from __future__ import annotations

import datetime as dt

import pytest

from dnsflow.operators import envelopes as env
from dnsflow.operators import events as ev
from dnsflow.operators import lines as ops
from dnsflow.operators.aggregate import counter_rows, latest_by_key, running_sum
from dnsflow.plans import envelopes

SCHEMA = "src_partition INT, src_offset BIGINT, ingest_time TIMESTAMP, msg_key STRING, value STRING"
INGEST = dt.datetime(2018, 11, 9, 0, 0, 0)

# (value, status, event_time, client_ip, query_name, ip_version)
LINES = [
    ("[1541570446] resolver[812:0] info: 192.0.2.10 www.example.com. A IN", "ok",
     "2018-11-07 06:00:46", "192.0.2.10", "www.example.com", "ipv4"),
    ("[1541570446] resolver[812:0] info: 192.0.2.10 www.example.com. AAAA IN", "ok",
     "2018-11-07 06:00:46", "192.0.2.10", "www.example.com", "ipv6"),
    ("[1541606400] resolver[812:0] info: 2001:db8::1 example.org. MX IN", "ok",
     "2018-11-07 16:00:00", "2001:db8::1", "example.org", "MX"),
    ("[1541635200] resolver[812:0] info: 192.0.2.11 . NS IN", "ok",
     "2018-11-08 00:00:00", "192.0.2.11", "", "NS"),
    ("[1541635201] resolver[812:0] info: 192.0.2.11 example.net a", "ok",
     "2018-11-08 00:00:01", "192.0.2.11", "example.ne", "a"),
    ("(1541635202) resolver[812:0] info! 192.0.2.12 example.com. A IN", "ok",
     "2018-11-08 00:00:02", "192.0.2.12", "example.com", "ipv4"),
    ("[1541635203] resolver[812:0] info: start of service (v1).", "ok",
     "2018-11-08 00:00:03", "start", "o", "service"),
    ("[1541635204] resolver[812:0] info:  192.0.2.13 example.com. A IN", "ok",
     "2018-11-08 00:00:04", "", "192.0.2.1", "example.com."),
    ("[1541635205] resolver[812:0] notice: init module 0: iterator", "not_info", None, None, None, None),
    ("[1541635206] resolver[812:0] info 192.0.2.10 example.com. A IN", "not_info", None, None, None, None),
    ("[1541635207] resolver[812:0] info: 192.0.2.10 example.com.  ", "too_few_tokens",
     None, None, None, None),
    ("[n/a] resolver[812:0] info: 192.0.2.10 example.com. A IN", "bad_epoch", None, None, None, None),
    ("[] resolver[812:0] info: 192.0.2.10 example.com. A IN", "bad_epoch", None, None, None, None),
    ("[1541635208] resolver[812:0] info: 192.0.2.10  example.com. A IN", "empty_name",
     None, None, None, None),
    ("restart", "too_few_tokens", None, None, None, None),
]


def _records(spark, values, partition=0):
    rows = [(partition, i, INGEST, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def line_records(spark):
    return _records(spark, [case[0] for case in LINES])


def test_line_status(line_records):
    got = {r.src_offset: r.status for r in ops.line_status(line_records).collect()}
    assert got == {i: case[1] for i, case in enumerate(LINES)}


def test_event_fields(line_records):
    got = {
        r.src_offset: (r.event_time, r.client_ip, r.query_name, r.ip_version)
        for r in ops.dns_events(line_records).collect()
    }
    want = {i: case[2:] for i, case in enumerate(LINES) if case[1] == "ok"}
    assert got == want


def test_null_and_empty_lines_are_rejected(spark):
    got = [r.status for r in ops.line_status(_records(spark, [None, "", " ", "   "])).collect()]
    assert got == ["too_few_tokens"] * 4


def test_counters_utc(line_records):
    got = {r.counter_key: r.n for r in counter_rows(ops.accepted_lines(line_records)).collect()}
    assert got == {"dns:2018-11-07": 3, "dns:2018-11-08": 5, "dns:total": 8}


def test_counters_shanghai(line_records):
    events = ops.accepted_lines(line_records, tz="Asia/Shanghai")
    got = {r.counter_key: r.n for r in counter_rows(events).collect()}
    assert got == {"dns:2018-11-07": 2, "dns:2018-11-08": 6, "dns:total": 8}


def test_no_counter_without_accepted_lines(spark):
    events = ops.accepted_lines(_records(spark, ["restart"]))
    assert counter_rows(events).count() == 0


def test_same_second_a_and_aaaa_share_one_event_row(line_records):
    lines = ev.accepted_bare_lines(line_records)
    rows = ev.event_rows(lines).collect()
    assert len(rows) == 7
    shared = [r for r in rows if r.row_key == "1541570446_192.0.2.10_www.example.com_2018-11-07_06_00"]
    assert len(shared) == 1
    assert shared[0].ipVersion == "ipv6"
    assert lines.count() == 8


def test_daylight_saving_labels(spark):
    # 2021-03-14 06:59:59 UTC is 01:59:59 EST; one second later is 03:00:00 EDT.
    recs = _records(spark, [
        "[1615705199] r[1:0] info: 192.0.2.1 a.example. A IN",
        "[1615705200] r[1:0] info: 192.0.2.1 a.example. A IN",
    ])
    got = sorted((r.event_time, r.hour_minute) for r in ops.time_buckets(recs, "America/New_York").collect())
    assert got == [("2021-03-14 01:59:59", "01_59"), ("2021-03-14 03:00:00", "03_00")]


KEYED = [
    ('{"rowKey":"k1","message":"first"}', "ok"),
    ('{"rowKey":"k1","message":"second","extra":1}', "ok"),
    ('{"rowKey":"k2","message":""}', "ok"),
    ('{"rowKey":"k3"}', "missing_field"),
    ('{"rowKey":7,"message":"m"}', "wrong_type"),
    ('{"rowKey":"k4","message":null}', "wrong_type"),
    ('{"rowKey":"","message":"m"}', "bad_key"),
    ('{"rowKey":', "bad_json"),
    ("[1]", "bad_json"),
]


def test_keyed_status_and_latest(spark):
    recs = _records(spark, [v for v, _ in KEYED])
    got = {r.src_offset: r.status for r in env.keyed_json_status(recs).collect()}
    assert got == {i: s for i, (_, s) in enumerate(KEYED)}
    latest = latest_by_key(env.keyed_messages(recs), "row_key", ["message"], ["src_partition", "src_offset"])
    assert {r.row_key: r.message for r in latest.collect()} == {"k1": "second", "k2": ""}


SHIPPER = [
    ('{"@timestamp":"2018-11-07T06:00:46.000Z","msgType":"dns","syslog_hostname":"ns1",'
     '"message":"Nov  7 06:00:46 ns1 resolver: info: 192.0.2.10 www.example.com. A IN"}',
     "ok", "2018-11-07T06:00:46.000Z_192.0.2.10_www.example.com._IPV4"),
    ('{"@timestamp":"t1","msgType":"dns","syslog_hostname":"ns1","message":"192.0.2.10 example.com. AAAA IN  "}',
     "ok", "t1_192.0.2.10_example.com._IPV6"),
    ('{"@timestamp":"t2","msgType":null,"syslog_hostname":"ns1","message":"error: 192.0.2.11 example.org. TXT IN"}',
     "ok", "t2_192.0.2.11_example.org._TXT"),
    ('{"@timestamp":null,"msgType":"dns","syslog_hostname":"ns1","message":"any four words pass"}',
     "ok", "null_any_four_words"),
    ('{"@timestamp":"t3","msgType":"dns","syslog_hostname":"ns1","message":"only three words"}',
     "too_few_tokens", None),
    ('{"@timestamp":"t4","msgType":"dns","syslog_hostname":"ns1","message":null}', "too_few_tokens", None),
    ('{"@timestamp":"t5","syslog_hostname":"ns1","message":"192.0.2.10 example.com. A IN"}',
     "missing_field", None),
    ("not json", "bad_json", None),
]


def test_shipper_status_and_keys(spark):
    recs = _records(spark, [v for v, _, _ in SHIPPER])
    got = {r.src_offset: (r.status, r.row_key) for r in env.with_shipper_status(recs).collect()}
    assert got == {i: (s, k) for i, (_, s, k) in enumerate(SHIPPER)}


def test_shipper_rejects_by_host(spark, tmp_path):
    values = [v for v, _, _ in SHIPPER]
    # Made up for the test: a reject with a numeric host, an accepted envelope
    # with a null host (not counted) and a redelivered copy of a reject.
    values += [
        '{"@timestamp":"t6","msgType":"dns","syslog_hostname":7,"message":"short"}',
        '{"@timestamp":"t7","msgType":"dns","syslog_hostname":null,"message":"a b c d"}',
    ]
    recs = _records(spark, values)
    copy = recs.where("src_offset = 4")
    recs.unionByName(copy).write.parquet(str(tmp_path / "shipper_records.parquet"))
    got = {
        (r.host, r.status): (r.n_records, r.first_ingest_time, r.last_ingest_time)
        for r in envelopes.shipper_host_reject_counts(spark, str(tmp_path)).collect()
    }
    assert got == {
        ("ns1", "too_few_tokens"): (2, INGEST, INGEST),
        ("ns1", "missing_field"): (1, INGEST, INGEST),
        (None, "bad_json"): (1, INGEST, INGEST),
        ("7", "too_few_tokens"): (1, INGEST, INGEST),
    }


def test_running_sum_keeps_zero_and_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 5), ("b", -5), ("c", 4), ("d", None)], "counter_key STRING, amount INT"
    )
    got = {r.counter_key: r.total for r in running_sum(df).collect()}
    assert got == {"a": 3, "b": 0, "c": 4, "d": 0}


def test_running_sum_is_64_bit(spark):
    df = spark.createDataFrame([("big", 2_000_000_000)] * 3, "counter_key STRING, amount INT")
    assert running_sum(df).collect()[0].total == 6_000_000_000


def test_wrapped_lines(spark):
    line = "[1541570446] resolver[812:0] info: 192.0.2.10 www.example.com. A IN"
    recs = _records(spark, ['{"message":"%s"}' % line, '{"message":7}', '{"msg":"x"}', "x"])
    got = {r.src_offset: r.status for r in env.with_wrapped_status(recs).collect()}
    assert got == {0: "ok", 1: "wrong_type", 2: "missing_field", 3: "bad_json"}
    lines = ev.accepted_wrapped_lines(recs).select("row_key", "message").collect()
    assert [(r.row_key, r.message) for r in lines] == [
        ("1541570446_192.0.2.10_www.example.com_2018-11-07_06_00", line)
    ]


def test_plans_have_no_python_udf(line_records):
    plan = ops.accepted_lines(line_records)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counter_plan_has_one_exchange(line_records):
    df = counter_rows(ops.accepted_lines(line_records).select("day"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
