"""Streaming jobs over small made-up topic files, with stops and resumes.

Each test writes its input files batch by batch into a fresh folder, runs
the job with ``availableNow`` until the input is used up, adds more files
and resumes from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from dnsflow.operators.aggregate import latest_by_key
from dnsflow.operators.envelopes import with_wrapped_status
from dnsflow.operators.events import accepted_wrapped_lines, overwrites
from dnsflow.plans.ingest import IngestOutputs, line_outputs
from dnsflow.sinks import tables
from dnsflow.sinks.tables import KeyedTable
from dnsflow.sources import kafka_records, read_log_stream
from dnsflow.streaming import jobs, seen

TOPIC = "src_partition INT, src_offset BIGINT, ingest_time TIMESTAMP, msg_key STRING, value STRING"
COUNTER = "src_partition INT, src_offset BIGINT, ingest_time TIMESTAMP, counter_key STRING, amount INT"
AT = dt.datetime(2018, 11, 9)

# Made-up resolver lines.
L1 = "[1541570446] resolver[812:0] info: 192.0.2.10 www.example.com. A IN"
L4 = "[1541635200] resolver[812:0] info: 192.0.2.11 . NS IN"


@pytest.fixture()
def run_root(scratch_dir):
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch_dir)
    os.makedirs(os.path.join(root, "source"))
    return root


def _offer(spark, root, rows, schema=TOPIC):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(root, "source"))


def _run(start):
    query = start()
    query.awaitTermination(120)
    query.stop()


def test_running_sum_across_restarts(spark, run_root):
    src, out, ck = (os.path.join(run_root, d) for d in ("source", "out", "ck"))

    def start():
        return jobs.running_sum_stream(spark, src, out, ck, available_now=True)

    _offer(spark, run_root, [(0, 0, AT, "a", 1), (0, 1, AT, "a", 2), (0, 2, AT, "b", 5)], COUNTER)
    _run(start)
    _offer(spark, run_root, [(0, 3, AT, "b", -5), (0, 4, AT, "c", 4), (0, 2, AT, "b", 5)], COUNTER)
    _run(start)
    _run(start)
    got = {r.counter_key: r.total for r in jobs.running_sum_table(out).read(spark).collect()}
    assert got == {"a": 3, "b": 0, "c": 4}


def test_late_line_counts_for_its_own_day(spark, run_root):
    src, out, ck = (os.path.join(run_root, d) for d in ("source", "out", "ck"))

    def start():
        return jobs.count_dns_queries_stream(spark, src, out, ck, available_now=True)

    _offer(spark, run_root, [(0, 0, AT, None, L4)])
    _run(start)
    # The second batch holds an older event and a copy of the first record.
    _offer(spark, run_root, [(0, 1, AT, None, L1), (0, 0, AT, None, L4)])
    _run(start)
    got = {r.counter_key: r.n for r in jobs.counter_table(out).read(spark).collect()}
    assert got == {"dns:2018-11-07": 1, "dns:2018-11-08": 1, "dns:total": 2}


def test_keyed_overwrite_across_batches(spark, run_root):
    src, out, ck = (os.path.join(run_root, d) for d in ("source", "out", "ck"))

    def start():
        return jobs.archive_keyed_json_stream(spark, src, out, ck, available_now=True)

    _offer(spark, run_root, [(0, 0, AT, None, '{"rowKey":"k1","message":"first"}')])
    _run(start)
    _offer(spark, run_root, [(0, 1, AT, None, '{"rowKey":"k1","message":"second"}')])
    _run(start)
    got = {r.row_key: r.message for r in jobs.message_table(out).read(spark).collect()}
    assert got == {"k1": "second"}


def test_bad_envelope_stops_the_archive_by_default(spark, run_root):
    src, out, ck = (os.path.join(run_root, d) for d in ("source", "out", "ck"))
    _offer(spark, run_root, [(0, 0, AT, None, '{"rowKey":"k1","message":"first"}'),
                             (0, 1, AT, None, '{"rowKey":')])
    query = jobs.archive_keyed_json_stream(spark, src, out, ck, available_now=True)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination(120)
    query.stop()


def test_bad_envelope_is_dropped_on_request(spark, run_root):
    src, out, ck = (os.path.join(run_root, d) for d in ("source", "out", "ck"))
    _offer(spark, run_root, [(0, 0, AT, None, '{"rowKey":"k1","message":"first"}'),
                             (0, 1, AT, None, '{"rowKey":')])
    _run(lambda: jobs.archive_keyed_json_stream(spark, src, out, ck, on_error="drop", available_now=True))
    got = {r.row_key: r.message for r in jobs.message_table(out).read(spark).collect()}
    assert got == {"k1": "first"}


def test_replayed_batch_leaves_table_unchanged(spark, run_root):
    table = KeyedTable(os.path.join(run_root, "t"), "row_key", ["message"], ["src_offset"])
    batch = spark.createDataFrame([("k1", "a", 0), ("k1", "b", 1), ("k2", "c", 2)],
                                  "row_key STRING, message STRING, src_offset BIGINT")
    table.upsert(batch, 0)
    first = sorted(table.read(spark).collect())
    table.upsert(batch, 0)
    assert sorted(table.read(spark).collect()) == first
    assert {r.row_key: r.message for r in first} == {"k1": "b", "k2": "c"}


def test_full_ingest_stream(spark, run_root):
    src, out, ck = (os.path.join(run_root, d) for d in ("source", "out", "ck"))
    wrapped = [(0, 0, AT, None, '{"message":"%s"}' % L1), (0, 1, AT, None, '{"message":"%s"}' % L4)]
    _offer(spark, run_root, wrapped[:1])
    _run(lambda: jobs.ingest_dns_events_stream(spark, src, out, ck, available_now=True))
    _offer(spark, run_root, wrapped)
    _run(lambda: jobs.ingest_dns_events_stream(spark, src, out, ck, available_now=True))
    outputs = IngestOutputs(out)
    assert outputs.read_events(spark).count() == 2
    assert outputs.read_documents(spark).count() == 2
    got = {r.counter_key: r.n for r in outputs.read_counters(spark).collect()}
    assert got == {"dns:2018-11-07": 1, "dns:2018-11-08": 1, "dns:total": 2}


def test_later_batch_decides_the_latest_message(spark, run_root):
    src, out, ck = (os.path.join(run_root, d) for d in ("source", "out", "ck"))

    def start():
        return jobs.archive_keyed_json_stream(spark, src, out, ck, available_now=True)

    _offer(spark, run_root, [(3, 0, AT, None, '{"rowKey":"k1","message":"from partition 3"}')])
    _run(start)
    _offer(spark, run_root, [(1, 9, AT, None, '{"rowKey":"k1","message":"from partition 1"}')])
    _run(start)
    got = {r.row_key: r.message for r in jobs.message_table(out).read(spark).collect()}
    assert got == {"k1": "from partition 1"}


def test_every_record_is_archived_or_quarantined(spark, run_root):
    src, out, ck, bad = (os.path.join(run_root, d) for d in ("source", "out", "ck", "bad"))
    # Made-up envelopes: good, cut short, and with text after the object.
    values = ['{"rowKey":"k1","message":"m"}', '{"rowKey":', '{"rowKey":"k2","message":"m"} x', '{"rowKey":"k3","message":"m"}{}']
    _offer(spark, run_root, [(0, k, AT, None, value) for k, value in enumerate(values)])
    _run(lambda: jobs.archive_keyed_json_stream(
        spark, src, out, ck, on_error="quarantine", quarantine=bad, available_now=True))
    assert [r.row_key for r in jobs.message_table(out).read(spark).collect()] == ["k1"]
    rows = spark.read.parquet(bad).collect()
    assert sorted((r.src_offset, r.status) for r in rows) == [(1, "bad_json"), (2, "bad_json"), (3, "bad_json")]


def test_quarantine_needs_a_folder(spark, run_root):
    with pytest.raises(ValueError, match="quarantine folder"):
        jobs.ingest_dns_events_stream(spark, run_root, run_root, run_root, on_error="quarantine")


def test_kafka_rows_become_topic_records(spark):
    # Made-up rows in the Kafka source's schema.
    kafka = spark.createDataFrame(
        [(b"k", L1.encode(), "resolver_log", 3, 41, AT, 0), (None, None, "resolver_log", 3, 42, AT, 0)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT",
    )
    rows = kafka_records(kafka).collect()
    assert [tuple(r) for r in rows] == [(3, 41, AT, "k", L1), (3, 42, AT, None, None)]


def test_stream_jobs_take_a_dataframe_source(spark, run_root):
    src, out, ck = (os.path.join(run_root, d) for d in ("source", "out", "ck"))
    _offer(spark, run_root, [(0, 0, AT, None, L4), (0, 1, AT, None, L1)])
    stream = read_log_stream(spark, "parquet", {"path": src})
    _run(lambda: jobs.count_dns_queries_stream(spark, stream, out, ck, available_now=True))
    got = {r.counter_key: r.n for r in jobs.counter_table(out).read(spark).collect()}
    assert got == {"dns:2018-11-07": 1, "dns:2018-11-08": 1, "dns:total": 2}


def test_two_archives_share_one_table(spark, run_root):
    out = os.path.join(run_root, "out")
    key = "2018-11-09T00:00:00.000Z_192.0.2.10_www.example.com._IPV4"
    # Made-up writes of one row key: the shipper's came first, though it is read last.
    shipped = ('{"@timestamp":"2018-11-09T00:00:00.000Z","msgType":"dns","syslog_hostname":"h",'
               '"message":"Nov  9 00:00:00 h resolver[1]: info: 192.0.2.10 www.example.com. A IN"}')
    keyed = [(0, 0, AT + dt.timedelta(hours=1), None, '{"rowKey":"%s","message":"later"}' % key)]
    sources = {}
    for name, rows in (("keyed", keyed), ("shipper", [(5, 9, AT, None, shipped)])):
        sources[name] = os.path.join(run_root, name)
        spark.createDataFrame(rows, TOPIC).coalesce(1).write.parquet(sources[name])
    assert jobs.shared_message_table(out).read(spark).isEmpty()
    _run(lambda: jobs.archive_keyed_json_stream(
        spark, sources["keyed"], out, os.path.join(run_root, "ck1"), shared=True, available_now=True))
    _run(lambda: jobs.archive_shipper_logs_stream(
        spark, sources["shipper"], out, os.path.join(run_root, "ck2"), shared=True, available_now=True))
    parts = jobs.shared_message_table(out).parts
    assert [part.read(spark).first().row_key for part in parts.values()] == [key, key]
    assert [tuple(r) for r in jobs.shared_message_table(out).read(spark).collect()] == [(key, "later")]


def test_archive_keeps_history_and_reports_rejects(spark, run_root):
    src, out, ck, history = (os.path.join(run_root, d) for d in ("source", "out", "ck", "history"))
    seen = []

    def run():
        query = jobs.archive_keyed_json_stream(spark, src, out, ck, on_error="drop", history=history, available_now=True)
        query.awaitTermination(120)
        seen.extend(p.observedMetrics["keyed_json"].asDict() for p in query.recentProgress if p.numInputRows)

    _offer(spark, run_root, [(0, 0, AT, None, '{"rowKey":"k1","message":"a"}'), (0, 1, AT, None, '{"rowKey":')])
    run()
    _offer(spark, run_root, [(0, 2, AT, None, '{"rowKey":"k1","message":"a"}'), (0, 3, AT, None, '{"rowKey":"k1","message":"b"}')])
    run()
    versions = jobs.message_history(spark, history).orderBy("version").collect()
    assert [(r.version, r.src_offset, r.message, r.is_current) for r in versions] == [(1, 0, "a", False), (2, 3, "b", True)]
    assert [(x["records"], x["ok"], x["bad_json"]) for x in seen] == [(2, 1, 1), (2, 2, 0)]


class CounterFiles:
    """A stand-in for a counter store: one file per counter, named for it."""

    def __init__(self, folder):
        self.folder = folder

    def set(self, pairs):
        for key, n in pairs:
            with open(os.path.join(self.folder, key), "w") as file:
                file.write(str(n))


def test_bare_lines_reach_events_documents_and_counter_store(spark, run_root):
    src, out, ck, bad, store = (os.path.join(run_root, d) for d in ("source", "out", "ck", "bad", "store"))
    os.mkdir(store)

    def start():
        return jobs.ingest_resolver_lines_stream(
            spark, src, out, ck, counter_client=partial(CounterFiles, store), quarantine=bad, available_now=True)

    _offer(spark, run_root, [(0, 0, AT, None, L1), (0, 1, AT, None, "restart")])
    _run(start)
    _offer(spark, run_root, [(0, 2, AT, None, L4), (0, 0, AT, None, L1)])
    _run(start)
    outputs = line_outputs(out)
    assert sorted(r.millisecond for r in outputs.read_events(spark).collect()) == [1541570446, 1541635200]
    assert outputs.read_documents(spark).columns == ["rokey", "date", "clientIp", "requestAddress"]
    assert [(r.src_offset, r.status) for r in spark.read.parquet(bad).collect()] == [(1, "too_few_tokens")]
    counters = {}
    for key in os.listdir(store):
        with open(os.path.join(store, key)) as file:
            counters[key] = int(file.read())
    assert counters == {"dns:2018-11-07": 1, "dns:2018-11-08": 1, "dns:total": 2}
    assert {r.counter_key: r.n for r in outputs.read_counters(spark).collect()} == counters


def test_line_from_the_future_does_not_close_minutes(spark, run_root):
    src, out, ck = (os.path.join(run_root, d) for d in ("source", "out", "ck"))
    at = dt.datetime(2018, 11, 7, 6, 1)
    line = "[%d] resolver[812:0] info: 192.0.2.10 www.example.com. A IN"

    def start():
        return jobs.minute_counts_watermarked(spark, src, out, ck, available_now=True)

    _offer(spark, run_root, [(0, 0, at, None, line % 1541570446), (0, 1, at, None, line % 4102444800)])
    _run(start)
    later = at + dt.timedelta(hours=1)
    _offer(spark, run_root, [(0, 2, at, None, line % 1541570447), (0, 3, later, None, line % 1541574100)])
    _run(start)
    _run(start)
    assert [(r.hour_minute, r.n) for r in spark.read.parquet(out).collect()] == [("06_00", 2)]


def test_offsets_are_kept_as_ranges(spark, run_root, monkeypatch):
    monkeypatch.setattr(seen, "STRETCH_BITS", 3)
    rng = random.Random(4)
    known, memory = set(), seen.SeenRecords(os.path.join(run_root, "seen"))
    offsets = [*range(100), *range(103, 140), *range(300, 303)]
    for batch_id in range(6):
        # Mostly new offsets in order, and some that came before.
        new = {(p, offset) for p in (0, 7) for offset in offsets[batch_id * 25 : batch_id * 25 + 25]}
        rows = sorted(new | set(rng.sample(sorted(known), min(5, len(known)))))
        batch = spark.createDataFrame([(*row, "x") for row in rows], "src_partition INT, src_offset BIGINT, value STRING")
        for _ in range(2):  # the second time as after a failure
            fresh = memory.first_arrivals(batch, batch_id)
            assert {(r.src_partition, r.src_offset) for r in fresh.collect()} == new - known
            memory.remember(fresh, batch_id)
        known |= new
    ranges = memory.before(batch, 6).collect()
    assert sorted(map(tuple, ranges)) == [(p, *x) for p in (0, 7) for x in ((0, 99), (103, 139), (300, 302))]


@pytest.mark.parametrize("table_kind", ["keyed", "summed"])
def test_folds_keep_the_table_and_its_size(spark, run_root, monkeypatch, table_kind):
    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    path, schema = os.path.join(run_root, "t"), "row_key STRING, n BIGINT, src_offset BIGINT"
    table = KeyedTable(path, "row_key", ["n"], ["src_offset"]) if table_kind == "keyed" else tables.SummedTable(path, "row_key")
    write = table.upsert if table_kind == "keyed" else table.add
    want = {}
    for batch_id in range(14):  # the seventh is empty
        rows = {"always": batch_id, f"k{batch_id % 5}": 10 * batch_id} if batch_id != 6 else {}
        batch = spark.createDataFrame([(k, n, batch_id) for k, n in rows.items()], schema)
        write(batch, batch_id)
        for key, n in rows.items():
            want[key] = n if table_kind == "keyed" else want.get(key, 0) + n
        if batch_id % 4 == 3:
            write(batch, batch_id)  # as after a failure
            write(spark.createDataFrame([("always", -1, -1)], schema), 0)  # that batch was folded before
        assert {r.row_key: r.n for r in table.read(spark).collect()} == want
    # Two folds and two periods of writes, however many batches there were.
    assert len([d for d in os.listdir(path) if d.startswith("part=")]) == 2 + 2 * 3


class Index:
    """A stand-in for a store with one file per row, which refuses all rows while a file ``<folder>.down`` exists."""

    def __init__(self, folder):
        self.folder = folder

    def _keep(self, pairs):
        if os.path.exists(self.folder + ".down"):
            raise ConnectionError("made up for the test")
        for key, value in pairs:
            with open(os.path.join(self.folder, key.replace(":", "-")), "w") as file:
                file.write(str(value))

    def put(self, cells):
        self._keep((f"{row.decode()} {name}", bytes(cell)) for row, _, name, cell in cells)

    index = set = _keep


@pytest.mark.parametrize("store,client", [("cells", "cell_client"), ("documents", "index_client"), ("counters", "counter_client")])
def test_refused_rows_are_sent_again(spark, run_root, store, client):
    folder = os.path.join(run_root, "store")
    os.mkdir(folder)
    outputs = IngestOutputs(os.path.join(run_root, "out"), **{client: partial(Index, folder)})
    records = [(0, 0, AT, None, '{"message":"%s"}' % L1), (0, 1, AT, None, '{"message":"%s"}' % L4),
               (0, 2, AT, None, '{"message":"%s"}' % L1.replace(" A ", " AAAA "))]
    lines = [accepted_wrapped_lines(spark.createDataFrame([r], TOPIC)) for r in records]

    def held():
        return {name: open(os.path.join(folder, name)).read() for name in os.listdir(folder)}

    open(folder + ".down", "w").close()
    with pytest.raises(Exception, match="made up for the test"):
        outputs.write(lines[0], 0)
    assert outputs.write(lines[0], 0, "skip")[store] > 0
    assert outputs.resend(spark, store, partial(Index, folder), "1").count() > 0  # refused again
    assert held() == {} and not outputs.outbox.pending(spark, store).isEmpty()
    os.unlink(folder + ".down")
    outputs.write(lines[1], 1, "skip")
    outputs.write(lines[2], 2, "skip")  # a newer line for the first row
    for attempt in ("2", "2", "3"):
        assert outputs.resend(spark, store, partial(Index, folder), attempt).isEmpty()
    assert outputs.outbox.pending(spark, store).isEmpty()
    # A store that was never down holds the same.
    other = os.path.join(run_root, "other")
    os.mkdir(other)
    whole = IngestOutputs(os.path.join(run_root, "out2"), **{client: partial(Index, other)})
    for batch_id, batch in enumerate(lines):
        whole.write(batch, batch_id)
    got, folder = held(), other
    assert got == held() != {}


class Ledger(Index):
    """A counter store that adds increments and keeps each counter's last batch."""

    def add(self, increments):
        for key, delta, batch_id in increments:
            path = os.path.join(self.folder, key.replace(":", "-"))
            total, last = map(int, open(path).read().split()) if os.path.exists(path) else (0, -1)
            if batch_id > last:
                with open(path, "w") as file:
                    file.write(f"{total + delta} {batch_id}")


def test_increments_sent_twice_count_once(spark, run_root):
    src, out, ck, store, kept = (os.path.join(run_root, d) for d in ("source", "out", "ck", "store", "increments"))
    os.mkdir(store)

    def start():
        return jobs.count_dns_queries_stream(spark, src, out, ck, increments=kept, increment_client=partial(Ledger, store), available_now=True)

    _offer(spark, run_root, [(0, 0, AT, None, L1), (0, 1, AT + dt.timedelta(seconds=1), None, L4)])
    _run(start)
    _offer(spark, run_root, [(0, 2, AT, None, L1), (0, 0, AT, None, L1)])
    _run(start)
    for name in ("1", ".1.crc"):
        os.unlink(os.path.join(ck, "commits", name))  # the second batch's end was not noted, so it runs again
    _run(start)
    second = int(AT.replace(tzinfo=dt.timezone.utc).timestamp())
    want = {(second, "dns:2018-11-07"): 2, (second, "dns:total"): 2, (second + 1, "dns:2018-11-08"): 1, (second + 1, "dns:total"): 1}
    assert {(r.batch_id, r.counter_key): r.delta for r in jobs.increment_table(kept).read(spark).collect()} == want
    totals = {name: int(open(os.path.join(store, name)).read().split()[0]) for name in os.listdir(store)}
    assert totals == {"dns-2018-11-07": 2, "dns-2018-11-08": 1, "dns-total": 3}
    assert {r.counter_key.replace(":", "-"): r.n for r in jobs.counter_table(out).read(spark).collect()} == totals


def test_overwritten_event_rows(spark, run_root):
    src, out, ck, report = (os.path.join(run_root, d) for d in ("source", "out", "ck", "report"))
    ipv6, late = L1.replace(" A ", " AAAA "), AT + dt.timedelta(seconds=5)

    def run(rows):
        _offer(spark, run_root, [(0, offset, at, None, '{"message":"%s"}' % line) for offset, at, line in rows])
        _run(lambda: jobs.ingest_dns_events_stream(
            spark, src, out, ck, on_error="drop", keep_overwrites=True, report=report, available_now=True))

    run([(0, AT, L1), (1, late, L1)])
    run([(2, late, ipv6), (3, late, "restart"), (0, AT, L1)])  # the same second as before, in another batch
    changes = IngestOutputs(out).read_overwrites(spark).collect()
    assert [(r.src_offset, r.ip_version, r.replaced_src_offset, r.replaced_ip_version) for r in changes] == [(2, "ipv6", 0, "ipv4")]
    counts = {(r.topic, r.status): r.n for r in jobs.batch_report(report).read(spark).groupBy("topic", "status").agg({"n": "sum"})
              .withColumnRenamed("sum(n)", "n").collect()}
    assert counts == {("wrapped_records", "ok"): 3, ("wrapped_records", "too_few_tokens"): 1}


@pytest.mark.parametrize("job", [
    jobs.count_dns_queries_stream, jobs.minute_counts_stream, jobs.archive_keyed_json_stream,
    jobs.archive_shipper_logs_stream, jobs.ingest_dns_events_stream, jobs.ingest_resolver_lines_stream])
def test_records_are_dealt_out_before_they_are_parsed(spark, run_root, monkeypatch, job):
    """A file may be read by one task; its records must not be parsed by one task too."""
    monkeypatch.setattr(jobs, "_start", lambda records, *rest: records)
    records = job(spark, f"{run_root}/source", f"{run_root}/target", f"{run_root}/checkpoint")
    steps = records._jdf.queryExecution().analyzed().toString().splitlines()
    dealt = [i for i, step in enumerate(steps) if "RepartitionByExpression" in step]
    parsed = [i for i, step in enumerate(steps) if "Generate explode" in step]
    assert dealt and parsed and max(parsed) < min(dealt)


def test_a_table_finds_its_last_batch_without_reading_its_rows(spark, run_root):
    table = KeyedTable(f"{run_root}/table", "k", ["v"])
    assert table.writes(spark) is None
    for batch_id in range(3):
        table.upsert(spark.range(1000).selectExpr("string(id) AS k", f"'{batch_id}' AS v"), batch_id)
    marks = table._marks(spark)
    assert sorted(r._batch for r in marks.collect()) == [0, 1, 2]
    scan = marks._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 3
    assert {r.v for r in table.read(spark).collect()} == {"2"}


@pytest.mark.parametrize("job", [
    jobs.archive_keyed_json_stream, jobs.archive_shipper_logs_stream, jobs.ingest_dns_events_stream])
def test_raw_text_is_kept_only_for_quarantine(spark, run_root, monkeypatch, job):
    monkeypatch.setattr(jobs, "_start", lambda records, *rest: records.columns)
    folders = [f"{run_root}/{name}" for name in ("source", "target", "checkpoint")]
    assert not {"value", "msg_key"} & set(job(spark, *folders, on_error="drop"))
    assert "value" in job(spark, *folders, on_error="quarantine", quarantine=f"{run_root}/bad")


def test_envelopes_are_parsed_once(spark):
    """Records made up for the test: a query, a line that is none, no text, no line, no JSON."""
    values = ['{"message":"%s"}' % L1, '{"message":"restart"}', None, '{"message":null}', "{"]
    records = spark.createDataFrame([(0, n, AT, None, value) for n, value in enumerate(values)], TOPIC)
    checked = with_wrapped_status(records).drop("status", "epoch_value")
    again = accepted_wrapped_lines(checked)
    want = accepted_wrapped_lines(records)
    assert again.select(want.columns).collect() == want.collect() and want.count() == 1
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (want, again)]
    assert plans[0].count("parseJson") == plans[1].count("parseJson") == 1


def test_overwrites_read_stored_lines_once(spark, run_root):
    """Lines made up for the test: changed within a day, kept, changed over days, and without a time of arrival."""
    day = 86_400
    lines = [("a", 1, "x"), ("a", 2, "y"), ("a", 3, "y"), ("a", day, "x"), ("b", 1, "x"), ("b", 3 * day, "x"), ("c", None, "x"), ("c", 1, "y")]
    rows = [(key, second, 0, n, "ipv4", text) for n, (key, second, text) in enumerate(lines)]
    spark.createDataFrame(rows, "row_key STRING, batch_id BIGINT, src_partition INT, src_offset BIGINT, ip_version STRING, message STRING"
                          ).write.parquet(f"{run_root}/lines")
    stored = latest_by_key(spark.read.parquet(f"{run_root}/lines"), ["row_key", "batch_id"],
                           ["src_partition", "src_offset", "ip_version", "message"], ["src_offset"])
    changes = overwrites(stored)
    assert {(r.row_key, r.batch_id, r.replaced_message) for r in changes.collect()} == {("a", 2, "x"), ("a", day, "y"), ("c", 1, "x")}
    ran = changes._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 1
