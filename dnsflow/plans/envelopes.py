"""Jobs and reports over the JSON topics.

* ``keyed_records``: JSON objects that carry their own ``rowKey``; the
  archive job keeps the latest ``message`` per key.
* ``shipper_records``: file-shipper envelopes around a syslog line; the
  shipper job keys each line by shipper stamp, client, name and record type.
* ``wrapped_records``: collector envelopes around a bare resolver line; the
  full ingest job builds the event table, search documents and counters.

Every function takes ``(spark, source_dir)`` and returns a DataFrame.  Record
copies are removed after filtering and projecting (``distinct_records``) or
not at all where copies cannot change the result (latest-by-key, distinct
counts, set membership).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsflow.functions import envelopes as J
from dnsflow.functions import lines as L
from dnsflow.functions.timefmt import seconds_between, utc_date_of
from dnsflow.operators import envelopes as ops
from dnsflow.operators import events as ev
from dnsflow.operators.aggregate import counter_rows, latest_by_key
from dnsflow.operators.policy import apply_policy
from dnsflow.operators.sequence import with_previous
from dnsflow.operators.traces import path_comparison
from dnsflow.sinks.exports import index_documents
from dnsflow.sinks.paths import run_dir
from dnsflow.sinks.tables import KeyedTable
from dnsflow.sources import distinct_records, read_table

RECORD_ORDER = ["src_partition", "src_offset"]


def _read(spark: SparkSession, source_dir: str, topic: str) -> DataFrame:
    return read_table(spark, source_dir, topic)


# ---------------------------------------------------------------- keyed JSON

def keyed_json_status(spark, source_dir):
    return distinct_records(ops.keyed_json_status(_read(spark, source_dir, "keyed_records")))


def keyed_messages(spark, source_dir):
    return distinct_records(ops.keyed_messages(_read(spark, source_dir, "keyed_records")))


def quarantine_keyed_json(spark, source_dir):
    df = ops.with_keyed_status(_read(spark, source_dir, "keyed_records"))
    return distinct_records(
        df.where(F.col("status") != J.OK).select(
            "src_partition", "src_offset", "ingest_time", "value", "status"
        )
    )


def archive_keyed_json(spark, source_dir, on_error: str = "fail"):
    """Latest message per row key (greatest partition, then offset)."""
    df = apply_policy(ops.with_keyed_status(_read(spark, source_dir, "keyed_records")), on_error)
    return latest_by_key(df, "row_key", ["message"], RECORD_ORDER)


def strict_keyed_json_check(spark, source_dir):
    """Run the archive under its default policy, where the first bad or
    incomplete envelope stops the job, and report how the run ended.

    One row: ``outcome`` is ``completed`` (with the rows of the message
    table in ``n_rows``) or ``stopped``, with the error that stopped it.
    """
    table = archive_keyed_json(spark, source_dir, on_error="fail")
    try:
        n, outcome, error = table.count(), "completed", None
    except Exception as exc:  # the job's own stop: a rejected record
        text = str(exc)
        at = text.find("rejected record:")
        if at < 0:
            raise
        n, outcome, error = None, "stopped", text[at:].splitlines()[0]
    return spark.createDataFrame(
        [(outcome, n, error)], "outcome STRING, n_rows BIGINT, error STRING"
    )


def key_write_counts(spark, source_dir):
    writes = keyed_messages(spark, source_dir)
    return writes.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.count_distinct("message").alias("n_messages"),
        F.max("ingest_time").alias("last_ingest_time"),
    )


DEFAULT_AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def message_table_as_of(spark, source_dir, as_of: dt.datetime = DEFAULT_AS_OF):
    """The archive rebuilt from the writes that had arrived by ``as_of``."""
    writes = ops.keyed_messages(_read(spark, source_dir, "keyed_records"))
    arrived = writes.where(F.col("ingest_time") <= F.lit(as_of))
    return latest_by_key(arrived, "row_key", ["message"], RECORD_ORDER)


def message_versions(spark, source_dir):
    """Writes that changed a key's message, numbered per key."""
    return ev.message_versions(keyed_messages(spark, source_dir))


def fold_message_table(spark, source_dir, target: str | None = None):
    """Fold all writes into a message table of one row per key; what did each day's writes still hold?

    ``target`` is a new table (``streaming.jobs.message_table`` reads it and takes
    later batches); by default it lies under the session's checkpoint folder.
    """
    writes = keyed_messages(spark, source_dir)
    table = KeyedTable(target or run_dir(spark, "folded_messages"), "row_key", ["message", "ingest_time"], RECORD_ORDER)
    table.upsert(writes, 0)
    size = F.sum(F.octet_length("row_key") + F.octet_length("message")).alias("bytes")
    day = utc_date_of(F.col("ingest_time")).cast("string").alias("arrival_day")
    count = F.count(F.lit(1))
    written = writes.groupBy(day).agg(count.alias("n_writes"), size)
    current = table.read(spark).groupBy(day).agg(count.alias("n_current"), size.alias("current_bytes"))
    return written.join(current, "arrival_day", "left").select(
        "arrival_day", "n_writes", F.coalesce("n_current", F.lit(0)).alias("n_current"),
        (F.col("bytes") - F.coalesce("current_bytes", F.lit(0))).alias("freed_bytes"))


# ------------------------------------------------------------ shipper JSON

def shipper_json_status(spark, source_dir):
    return distinct_records(ops.shipper_json_status(_read(spark, source_dir, "shipper_records")))


def shipper_events(spark, source_dir):
    return distinct_records(
        ops.shipper_events(_read(spark, source_dir, "shipper_records")).drop("ingest_time")
    )


def quarantine_shipper_json(spark, source_dir):
    df = ops.with_shipper_status(_read(spark, source_dir, "shipper_records"))
    return distinct_records(
        df.where(F.col("status") != J.OK).select(
            "src_partition", "src_offset", "ingest_time", "value", "status"
        )
    )


def archive_shipper_logs(spark, source_dir, on_error: str = "fail"):
    """Latest message per derived key.  Short messages are always skipped;
    ``on_error`` applies to bad JSON and missing keys."""
    df = ops.with_shipper_status(_read(spark, source_dir, "shipper_records"))
    df = df.where(F.col("status") != L.TOO_FEW_TOKENS)
    df = apply_policy(df, on_error)
    return latest_by_key(df, "row_key", ["message"], RECORD_ORDER)


def shipper_host_counts(spark, source_dir):
    rows = distinct_records(
        ops.shipper_events(_read(spark, source_dir, "shipper_records")).select(
            "src_partition", "src_offset", "host", "row_key"
        )
    )
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("row_key").alias("n_row_keys")
    )


def shipper_host_reject_counts(spark, source_dir):
    """Rejected shipper envelopes per sending host and reason, with the
    first and last ingest time of each, to find the shipper that sends bad
    envelopes and when it started.  The host is the envelope's
    ``syslog_hostname`` text; it is null when the envelope is not a JSON
    object or lacks that member.  Partial counts are combined map-side, so
    a host that sends most of the rejects adds one row per task, not one
    task of all its records."""
    df = ops.with_shipper_status(_read(spark, source_dir, "shipper_records"), keep_sender=True)
    rows = distinct_records(
        df.where(F.col("status") != J.OK).select(
            "src_partition", "src_offset", "ingest_time", F.col("sender").alias("host"), "status"
        )
    )
    return rows.groupBy("host", "status").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("ingest_time").alias("first_ingest_time"),
        F.max("ingest_time").alias("last_ingest_time"),
    )


def shipper_field_inventory(spark, source_dir):
    """Top-level keys of shipper envelopes: records holding each, and how
    many of those hold a JSON null there."""
    records = _read(spark, source_dir, "shipper_records")
    members = ops.object_members(records)
    members = members.select("src_partition", "src_offset", "field", "is_null").distinct()
    return members.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("is_null"), 1)).alias("n_null"),
    )


SHIPPED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def _shipping_time():
    """The instant in ``shipped_at``; null if it isn't one.

    The zone is read from the text, so the session's own plays no part.
    """
    shaped = (F.length("shipped_at") == 24) & F.col("shipped_at").endswith("Z")
    return F.when(shaped, F.try_to_timestamp(F.col("shipped_at"), F.lit(SHIPPED_AT_FORMAT)))


def shipper_silences(spark, source_dir, silence: int = 3600, delay: int = 60):
    """Periods of over ``silence`` seconds without a record of a host, and what it caught up later.

    ``n_caught_up`` counts accepted records stamped within the period that arrived more
    than ``delay`` seconds after their stamp.
    """
    records = _read(spark, source_dir, "shipper_records").where("msg_key is not null")
    host = F.col("msg_key").alias("host")
    times = records.select(host, "ingest_time", utc_date_of(F.col("ingest_time")).alias("day")).distinct()
    pauses = with_previous(times, ["host"], ["day"], ["ingest_time"], ["ingest_time"])
    pauses = pauses.where(F.unix_micros("ingest_time") - F.unix_micros("prev_ingest_time") > silence * 1_000_000)
    pauses = pauses.select("host", F.col("prev_ingest_time").alias("silent_from"), F.col("ingest_time").alias("silent_to"))
    sent = ops.with_shipper_status(records).where(F.col("status") == J.OK)
    sent = distinct_records(sent.select(*RECORD_ORDER, host, "ingest_time", _shipping_time().alias("stamp")))
    late = sent.where(F.unix_micros("ingest_time") - F.unix_micros("stamp") > delay * 1_000_000)
    # Both sides meet by day, so a host with many records and pauses is compared in parts.
    days = F.sequence(utc_date_of(F.col("silent_from")), utc_date_of(F.col("silent_to")))
    within = (F.col("stamp") > F.col("silent_from")) & (F.col("stamp") < F.col("silent_to"))
    caught_up = late.withColumn("day", utc_date_of(F.col("stamp"))).join(pauses.withColumn("day", F.explode(days)), ["host", "day"]).where(within)
    counts = caught_up.groupBy("host", "silent_from").agg(F.count(F.lit(1)).alias("n_caught_up"))
    return pauses.join(counts, ["host", "silent_from"], "left").select(
        "host", "silent_from", "silent_to", F.coalesce("n_caught_up", F.lit(0)).alias("n_caught_up"))


def shipper_delivery_lag(spark, source_dir, accuracy: int = 10000):
    """Per host: median and 99th percentile of ingest time minus shipper stamp."""
    rows = distinct_records(
        ops.shipper_events(_read(spark, source_dir, "shipper_records")).select(
            "src_partition", "src_offset", "ingest_time", "host", "shipped_at"
        )
    )
    lag = seconds_between(F.col("ingest_time"), F.unix_micros(_shipping_time()) / F.lit(1e6))
    rows = rows.withColumn("lag", lag)
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("lag").isNull(), 1)).alias("n_unparsed"),
        q.alias("_q"),
    ).select(
        "host", "n_records", "n_unparsed",
        F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p99"),
    )


def shared_message_table(spark, source_dir):
    """One message table written by the keyed and the shipper archive jobs:
    latest write by ingest time, then partition, then offset."""
    keyed = ops.with_keyed_status(_read(spark, source_dir, "keyed_records")).where(
        F.col("status") == J.OK
    )
    shipper = ops.with_shipper_status(_read(spark, source_dir, "shipper_records")).where(
        F.col("status") == J.OK
    )
    cols = ["ingest_time", "src_partition", "src_offset", "row_key", "message"]
    both = keyed.select(*cols).unionByName(shipper.select(*cols))
    return latest_by_key(both, "row_key", ["message"], ["ingest_time", *RECORD_ORDER])


# ----------------------------------------------------------- wrapped lines

def unwrap_lines(spark, source_dir):
    return distinct_records(ops.unwrap_lines(_read(spark, source_dir, "wrapped_records")))


def quarantine_wrapped_records(spark, source_dir):
    df = ops.with_wrapped_status(_read(spark, source_dir, "wrapped_records"))
    return distinct_records(
        df.where(F.col("status") != L.OK).select(
            "src_partition", "src_offset", "ingest_time", "value", "status"
        )
    )


def _wrapped_events(spark, source_dir, on_error: str = "drop", tz: str = "UTC"):
    records = _read(spark, source_dir, "wrapped_records")
    return ev.accepted_wrapped_lines(records, on_error=on_error, tz=tz)


def ingest_dns_events(spark, source_dir, on_error: str = "fail"):
    """The wide event table: one row per event row key, latest line wins."""
    return ev.event_rows(_wrapped_events(spark, source_dir, on_error), "timestamp")


def ingest_dns_documents(spark, source_dir):
    return ev.documents(ingest_dns_events(spark, source_dir, "drop"), ev.FULL_DOCUMENT)


DEFAULT_OUTAGE = (dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc))


def resend_missed_documents(spark, source_dir, outage: tuple[dt.datetime, dt.datetime] = DEFAULT_OUTAGE, index_client=None):
    """Documents that a search index missed in an ``outage`` (start and end) and still lacks.

    They are the documents of event rows whose line arrived in the outage; rows that
    got a newer line since were indexed then.  With ``index_client`` they are sent to the
    index first.  A running ingest job needs no times: it keeps what the index
    refused in its outbox, and ``IngestOutputs.resend`` sends that.
    """
    lines = _wrapped_events(spark, source_dir)
    values = ["ingest_time", "day", "hour_minute", "epoch_seconds", "client_ip", "query_name", "ip_version", "message"]
    winners = latest_by_key(lines, "row_key", values, RECORD_ORDER)
    start, end = outage
    missed = winners.where((F.col("ingest_time") >= F.lit(start)) & (F.col("ingest_time") < F.lit(end)))
    docs = ev.documents(missed.select("row_key", *ev.event_columns(missed, "timestamp")), ev.FULL_DOCUMENT)
    if index_client is not None:
        index_documents(ev.document_json(docs), index_client)
    return docs


def ingest_dns_counters(spark, source_dir):
    lines = distinct_records(_wrapped_events(spark, source_dir).select(*RECORD_ORDER, "day"))
    return counter_rows(lines)


def event_row_keys(spark, source_dir):
    lines = distinct_records(
        _wrapped_events(spark, source_dir).select(*RECORD_ORDER, "row_key", "record_type")
    )
    return lines.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("record_type").alias("n_record_types"),
    )


# ----------------------------------------- event rows from bare resolver lines

def line_event_rows(spark, source_dir):
    """The counting job's event table from bare lines; the epoch column is
    named ``millisecond`` although it holds seconds."""
    lines = ev.accepted_bare_lines(_read(spark, source_dir, "resolver_lines"))
    return ev.event_rows(lines, "millisecond")


def line_search_documents(spark, source_dir):
    return ev.documents(line_event_rows(spark, source_dir), ev.SHORT_DOCUMENT)


def event_table_overwrites(spark, source_dir):
    """Event rows whose stored line changed from one second of arrivals to the next."""
    writes = _wrapped_events(spark, source_dir).withColumn("batch_id", F.unix_seconds("ingest_time"))
    return ev.overwrites(latest_by_key(writes, ["row_key", "batch_id"], [*RECORD_ORDER, "ip_version", "message"], RECORD_ORDER))


def reconcile_ingest_paths(spark, source_dir):
    """Which log lines were lost, rejected or read differently on one of the three ingest paths."""
    return path_comparison(_read(spark, source_dir, "traced_records"))
