"""Estimates within their bounds, exports as their stores get them, and the preview, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict
from functools import partial

import pytest

from dnsflow.operators import reports
from dnsflow.plans import envelopes, exports, resolver, topics
from dnsflow.sinks.tables import KeyedTable
from dnsflow.sources import read_log_stream
from dnsflow.streaming import jobs


@pytest.mark.parametrize("report,exact", [("approx_distinct_clients_daily", "client_ip"), ("approx_distinct_names_daily", "query_name")])
def test_distinct_estimates(spark, sf_medium, report, exact):
    seen = defaultdict(set)
    for row in resolver.dns_events(spark, sf_medium).select("day", exact).collect():
        seen[row.day].add(row[exact])
    got = {row.day: row[1] for row in getattr(resolver, report)(spark, sf_medium).collect()}
    assert got.keys() == seen.keys()
    assert all(abs(got[day] - len(values)) <= max(1, 0.05 * len(values)) for day, values in seen.items())


def within(value, values, share, slack=0.02):
    """Is ``value`` one of ``values`` whose rank is about ``share``?"""
    below = sum(x < value - 1e-6 for x in values) / len(values)
    upto = sum(x <= value + 1e-6 for x in values) / len(values)
    return below - slack <= share <= upto + slack + 1 / len(values)


def test_ingest_lag_quantiles(spark, sf_small):
    lags = defaultdict(list)
    for row in resolver.accepted_events(spark, sf_small, ["day", "epoch_seconds", "ingest_time"]).collect():
        lags[row.day].append(row.ingest_time.timestamp() - row.epoch_seconds)
    found = resolver.ingest_lag_quantiles(spark, sf_small)
    days, p50, p99 = (next(c for c in found.columns if part in c) for part in ("day", "50", "99"))
    rows = found.collect()
    assert {row[days] for row in rows} == lags.keys()
    assert all(within(row[p50], lags[row[days]], 0.5) and within(row[p99], lags[row[days]], 0.99) for row in rows)


def test_shipper_delivery_lag(spark, sf_small):
    lags = defaultdict(list)
    for row in envelopes.shipper_events(spark, sf_small).join(
            spark.read.parquet(os.path.join(sf_small, "shipper_records.parquet")).select("src_partition", "src_offset", "ingest_time").distinct(),
            ["src_partition", "src_offset"]).collect():
        if row.shipped_at and row.shipped_at.endswith("Z") and len(row.shipped_at) == 24:
            lags[row.host].append(row.ingest_time.timestamp() - dt.datetime.fromisoformat(row.shipped_at).timestamp())
    rows = envelopes.shipper_delivery_lag(spark, sf_small).collect()
    assert {row.host for row in rows if row.p50 is not None} == lags.keys()
    assert all(within(row.p50, lags[row.host], 0.5) and within(row.p99, lags[row.host], 0.99) for row in rows if row.p50 is not None)


def test_volume_anomalies(spark):
    # Made-up counts: a client whose last day is far above its usual ten lines, and a steady one.
    counts = {"a": [10, 11, 9, 10, 60], "b": [5, 5, 5, 5, 5], "new": [1, 90]}
    rows = [(client, f"2026-03-0{day + 1}") for client, days in counts.items() for day, n in enumerate(days) for _ in range(n)]
    found = reports.volume_anomalies(spark.createDataFrame(rows, "client_ip string, day string")).collect()
    assert [(r.client_ip, r.day, r.n, r.usual_n, r.mad, r.direction) for r in found] == [("a", "2026-03-05", 60, 10.0, 1.0, "high")]
    assert found[0].score == pytest.approx(50 / 1.4826)


def test_lookalike_zones(spark):
    clients = {"milo.test": 5, "mllo.test": 1, "mlio.test": 2, "mil.test": 1, "milo.tes": 5, "other.test": 9, "miloo.test": 6, "mloi.test": 1}
    rows = [(zone, f"client {k}") for zone, n in clients.items() for k in range(n)]
    found = reports.lookalikes(spark.createDataFrame(rows + rows + [(None, "x")], "zone string, client_ip string"))
    want = {("mllo.test", "milo.test"), ("mlio.test", "milo.test"), ("mil.test", "milo.test"), ("milo.test", "miloo.test"),
            ("mloi.test", "mlio.test"), ("mllo.test", "mlio.test")}
    assert sorted((r.zone, r.resembles) for r in found.collect()) == sorted(want)


def test_search_documents_as_json(spark, odd_dir):
    bodies = {r.rokey: json.loads(r.doc) for r in exports.search_document_json(spark, odd_dir).collect()}
    assert bodies == {r.rokey: {k: v for k, v in r.asDict().items() if v is not None}
                      for r in envelopes.ingest_dns_documents(spark, odd_dir).collect()}


class Region:
    """A stand-in for a wide-column store that writes each chunk it gets to a file."""

    def __init__(self, folder):
        self.folder = tempfile.mkdtemp(dir=folder)

    def put(self, cells):
        with open(os.path.join(self.folder, f"{len(os.listdir(self.folder)):06}"), "w") as file:
            json.dump([(bytes(row).hex(), name, bytes(cell or b"").hex()) for row, _, name, cell in cells], file)


def test_bulk_load_sends_sorted_ranges(spark, sf_small, scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    files = exports.bulk_load_events(spark, sf_small, files=4, cell_client=partial(Region, folder)).collect()
    cells = sorted((bytes(r.row).hex(), r.qualifier, bytes(r.cell or b"").hex()) for r in exports.event_cells(spark, sf_small).collect())
    assert sum(f.n_cells for f in files) == 7 * sum(f.n_rows for f in files) == len(cells)
    assert all(a.last_key.encode() < b.first_key.encode() for a, b in zip(files, files[1:]))
    got = []
    for task in os.listdir(folder):
        chunks = [open(os.path.join(folder, task, name)).read() for name in sorted(os.listdir(os.path.join(folder, task)))]
        sent = [tuple(cell) for chunk in chunks for cell in json.loads(chunk)]
        assert sent == sorted(sent)
        got += sent
    assert sorted(got) == cells


def test_fan_out_over_the_whole_table(spark, odd_dir):
    want = {"events": envelopes.ingest_dns_events(spark, odd_dir, "drop").count(), "counters": envelopes.ingest_dns_counters(spark, odd_dir).count()}
    got = {r.output: (r.n_rows, r.n_skipped) for r in exports.guarded_fan_out(spark, odd_dir).collect()}
    assert got == {"events": (want["events"], 0), "documents": (want["events"], 0), "counters": (want["counters"], 0)}


def test_folded_messages_take_later_batches(spark, sf_small, scratch_dir):
    target = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "messages")
    envelopes.fold_message_table(spark, sf_small, target).collect()
    table = {r.row_key: r.message for r in jobs.message_table(target).read(spark).collect()}
    assert table == {r.row_key: r.message for r in envelopes.archive_keyed_json(spark, sf_small, "drop").collect()}
    key = min(table)
    later = spark.createDataFrame([(key, "newer", 0, 0, None)], "row_key string, message string, src_partition int, src_offset long, ingest_time timestamp")
    KeyedTable(target, "row_key", ["message", "ingest_time"], envelopes.RECORD_ORDER).upsert(later, 1)
    assert {r.row_key: r.message for r in jobs.message_table(target).read(spark).collect()} == table | {key: "newer"}


def test_preview_of_a_stream(spark, odd_dir, scratch_dir):
    folder = tempfile.mkdtemp(dir=scratch_dir)
    source = os.path.join(folder, "source")
    spark.read.parquet(os.path.join(odd_dir, "keyed_records.parquet")).write.parquet(source)
    stream = read_log_stream(spark, "parquet", {"path": source}, "keyed_records")
    jobs.extraction_preview_stream(spark, stream, "keyed_records", os.path.join(folder, "ck"), sink="memory", available_now=True).awaitTermination(120)
    got = {(r.src_partition, r.src_offset): r for r in spark.table("preview_keyed_records").collect()}
    batch = {(r.src_partition, r.src_offset): r for r in topics.extraction_preview(spark, odd_dir).where("topic = 'keyed_records'").collect()}
    assert got == batch
    for row in envelopes.keyed_messages(spark, odd_dir).collect():
        shown = got[row.src_partition, row.src_offset]
        assert shown.status == "ok" and json.loads(shown.fields) == {"row_key": row.row_key, "message": row.message}
