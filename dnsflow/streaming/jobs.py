"""Structured Streaming versions of the jobs.

Every job reads a topic as a stream, owns its checkpoint folder and writes
through ``foreachBatch`` into tables keyed by batch id, so a batch replayed
after a failure replaces exactly what it wrote before.

Record copies (a landing batch written twice) are told by their topic
position: ``dnsflow.streaming.seen`` keeps the ranges of offsets that a query has
taken in, so a copy counts once however late it comes.  Counters are sums of what
each batch adds.  No watermark is set on them: a line for an old day still
raises that day.

Each job reads ``source``: a folder of topic files, or a streaming
DataFrame of topic records such as ``dnsflow.sources.read_log_stream``
gives for a Kafka topic.  Each job function returns the ``StreamingQuery``; ``available_now=True``
processes what is there in bounded batches and stops (backfills, tests).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dnsflow.functions import envelopes as J
from dnsflow.functions import lines as L
from dnsflow.operators import envelopes as env
from dnsflow.operators import events as ev
from dnsflow.operators import lines as line_ops
from dnsflow.functions.timefmt import day_of, local_time_text, minute_label
from dnsflow.operators.aggregate import counter_rows, increment_rows, running_sum
from dnsflow.operators.policy import apply_policy
from dnsflow.plans.ingest import IngestOutputs, line_outputs
from dnsflow.sinks import exports
from dnsflow.sinks.tables import KeyedTable, SharedTable, SummedTable
from dnsflow.sources import RECORD_KEY, read_stream
from dnsflow.streaming.seen import SeenRecords

ORDER = ["src_partition", "src_offset"]


def _start(records: DataFrame, write, checkpoint: str, trigger: str, available_now: bool,
           report: tuple[str, str] | None = None) -> StreamingQuery:
    """Run ``write(batch, batch_id)`` on every batch of ``records``, without copies of earlier ones.

    ``report`` is the folder of a batch report and the topic it is for; the
    records then need ``ingest_time`` and ``status``.
    """
    seen = SeenRecords(f"{checkpoint.rstrip('/')}/seen_offsets")
    counts = report and batch_report(report[0])

    def run(batch: DataFrame, batch_id: int) -> None:
        # Looking up offsets reads the batch twice; the source is read and parsed once.
        records = batch.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        # Every table, the report and the ranges read the new records; they are looked up once.
        fresh = seen.first_arrivals(records, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(fresh, batch_id)
            if report:
                counts.add(status_counts(fresh, report[1]), batch_id)
            seen.remember(fresh, batch_id)
        finally:
            fresh.unpersist()
            records.unpersist()

    stream = records.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(run)
    return (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime=trigger)).start()


def batch_report(folder: str) -> SummedTable:
    """Records per second of arrivals (``batch_id``), topic and status, as a job with ``report=folder`` keeps them."""
    return SummedTable(folder, ["batch_id", "topic", "status"])


def status_counts(records: DataFrame, topic: str) -> DataFrame:
    second = F.unix_seconds("ingest_time").alias("batch_id")
    return records.groupBy(second, F.lit(topic).alias("topic"), "status").agg(F.count(F.lit(1)).alias("n"))


def _records(spark, source, topic, max_files_per_trigger):
    """``source`` is a folder of topic files, or a streaming DataFrame of
    topic records (for example ``read_log_stream`` over Kafka)."""
    if isinstance(source, DataFrame):
        return source
    return read_stream(spark, source, topic, max_files_per_trigger)


def _dealt_records(spark, source, topic, max_files_per_trigger):
    """``_records`` dealt out by position, for jobs that parse them.

    A large file or topic partition may be read by one task; all tasks then parse
    its records.  Copies of a record meet in one task.
    """
    return _records(spark, source, topic, max_files_per_trigger).repartition(*RECORD_KEY)


# ------------------------------------------------------------------ counters

def counter_table(target: str) -> SummedTable:
    """Daily and total counters."""
    return SummedTable(target)


def increment_table(target: str) -> SummedTable:
    """What each second of arrivals (``batch_id``) added to the counters."""
    return SummedTable(target, ["batch_id", "counter_key"], "delta")


def count_dns_queries_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: str = "1 second", tz: str = "UTC", available_now: bool = False,
    max_files_per_trigger: int | None = None, increments: str | None = None, increment_client=None,
    report: str | None = None,
) -> StreamingQuery:
    """Keep ``dns:<day>`` and ``dns:total`` current from the resolver line stream.

    ``increments``: a folder that keeps what was added and when (``increment_table``).
    ``increment_client``: a client factory for a counter store that adds
    increments itself; see ``dnsflow.sinks.exports.add_increments`` for how it
    tells a repeated batch.  ``report``: a folder for a ``batch_report``.
    """
    lines = line_ops.with_line_status(_dealt_records(spark, source, "resolver_lines", max_files_per_trigger))
    day = F.when(F.col("status") == L.OK, day_of(local_time_text(F.col("epoch_value"), tz)))
    table, kept = counter_table(target), increments and increment_table(increments)

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(F.col("status") == L.OK)
        counts = counter_rows(accepted)
        table.add(counts, batch_id)
        if increments:
            kept.add(increment_rows(accepted), batch_id)
        if increment_client is not None:
            sent = counts.select("counter_key", F.col("n").alias("delta"), F.lit(batch_id).alias("batch_id"))
            exports.send_partitions(sent, increment_client, exports.add_increments)

    rows = lines.select(*RECORD_KEY, "ingest_time", "status", day.alias("day"))
    return _start(rows, write, checkpoint, trigger, available_now, report and (report, "resolver_lines"))


def minute_table(target: str) -> SummedTable:
    return SummedTable(target, ["day", "hour_minute"])


def minute_counts_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: str = "1 second", available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-minute counts, updating old minutes when late lines arrive."""
    lines = line_ops.accepted_lines(_dealt_records(spark, source, "resolver_lines", max_files_per_trigger))
    table = minute_table(target)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.groupBy("day", "hour_minute").agg(F.count(F.lit(1)).alias("n")), batch_id)

    return _start(lines.select(*RECORD_KEY, "day", "hour_minute"), write, checkpoint, trigger, available_now)


def minute_counts_watermarked(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    lateness: str = "10 minutes", max_ahead_seconds: int = 3600,
    trigger: str = "1 second", available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-minute counts that close each minute once the event-time
    watermark passes it plus ``lateness``; lines arriving later are dropped.

    Append mode emits each minute once, when it closes, and the state of
    closed minutes (and of the copy check) is evicted, so state stays
    bounded however long the stream runs.  The Parquet sink is exactly-once.

    A line dated more than ``max_ahead_seconds`` after it arrived comes from a
    wrong clock.  It would close all minutes up to its own and so shut out
    real traffic; such lines are left out.
    """
    lines = line_ops.accepted_lines(_records(spark, source, "resolver_lines", max_files_per_trigger))
    lines = lines.where(F.col("epoch_seconds") <= F.unix_seconds("ingest_time") + max_ahead_seconds)
    ts = lines.select(*RECORD_KEY, F.timestamp_seconds("epoch_seconds").alias("event_time"))
    ts = ts.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(RECORD_KEY)
    start = local_time_text(F.unix_seconds("w.start"))
    counts = ts.groupBy(F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(
        day_of(start).alias("day"),
        minute_label(start).alias("hour_minute"),
        F.col("w.start").alias("minute_start"),
        "n",
    )
    w = counts.writeStream.outputMode("append").format("parquet").option("path", target)
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def running_sum_table(target: str) -> SummedTable:
    return SummedTable(target, value="total")


def running_sum_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: str = "1 second", available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running 64-bit total per counter key; keys never expire."""
    increments = _records(spark, source, "counter_increments", max_files_per_trigger)
    table = running_sum_table(target)
    return _start(increments.select(*RECORD_KEY, "counter_key", "amount"),
                  lambda batch, batch_id: table.add(running_sum(batch), batch_id), checkpoint, trigger, available_now)


# -------------------------------------------------------------- message tables

def message_table(target: str) -> KeyedTable:
    return KeyedTable(target, "row_key", ["message"], ORDER)


def shared_message_table(target: str) -> SharedTable:
    """The message table that both archive jobs feed when they run with ``shared=True``."""
    return SharedTable(target, ("keyed_json", "shipper"), "row_key", ["message"], ["ingest_time", *ORDER])


def message_history(spark: SparkSession, history: str) -> DataFrame:
    """Numbered versions of every message, from the writes an archive job kept under ``history``."""
    return ev.message_versions(spark.read.parquet(history).drop("batch"))


def _observed(checked: DataFrame, name: str) -> DataFrame:
    """Count each batch's records by status as they pass, copies included, for the query's progress reports."""
    statuses = (J.OK, J.BAD_JSON, J.MISSING_FIELD, J.WRONG_TYPE, J.BAD_KEY, L.TOO_FEW_TOKENS)
    counts = [F.count_if(F.col("status") == status).alias(status) for status in statuses]
    return checked.observe(name, F.count(F.lit(1)).alias("records"), *counts)


def _kept(checked: DataFrame, on_error: str, *columns: str) -> DataFrame:
    """What a job uses of its parsed records; the raw text only if rejected records are set aside."""
    return checked.select(*RECORD_KEY, "ingest_time", "status", *columns, *(["value"] if on_error == "quarantine" else []))


def _quarantine_writer(on_error: str, folder: str | None):
    """A function that writes a batch's rejected records aside, if the policy is to do so."""
    if on_error == "quarantine" and not folder:
        raise ValueError("on_error='quarantine' needs a quarantine folder")

    def write(checked: DataFrame, batch_id: int) -> None:
        if on_error == "quarantine":
            bad = checked.where(F.col("status") != J.OK).select(
                "src_partition", "src_offset", "ingest_time", "value", "status"
            )
            bad.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={int(batch_id)}")

    return write


def _archive_batch(table: KeyedTable, on_error: str, quarantine: str | None, skipped: tuple[str, ...] = (),
                   history: str | None = None):
    """Records with a ``skipped`` status never stop the job, but are quarantined like others."""
    set_aside = _quarantine_writer(on_error, quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        set_aside(batch, batch_id)
        ok = apply_policy(batch.where(~F.col("status").isin(*skipped)), on_error)
        if history:
            writes = ok.select("row_key", "message", *ORDER, "ingest_time")
            writes.write.mode("overwrite").parquet(f"{history.rstrip('/')}/batch={int(batch_id)}")
        table.upsert(ok, batch_id)

    return write


def archive_keyed_json_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    on_error: str = "fail", quarantine: str | None = None, shared: bool = False, history: str | None = None,
    report: str | None = None, trigger: str = "1 second", available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert the latest message per row key from the keyed JSON stream.

    ``on_error``: ``fail`` (default) stops at the first bad envelope,
    ``drop`` skips it, ``quarantine`` writes it to ``quarantine``.
    ``shared``: ``target`` is also fed by the shipper archive; read it with
    ``shared_message_table``.  ``history``: a folder that keeps every accepted
    write, for ``message_history``.  ``report``: a folder for a ``batch_report``.
    Each batch's progress report also counts its rows by status under ``keyed_json``.
    """
    raw = _dealt_records(spark, source, "keyed_records", max_files_per_trigger)
    checked = _observed(_kept(env.with_keyed_status(raw), on_error, "row_key", "message"), "keyed_json")
    table = shared_message_table(target).parts["keyed_json"] if shared else message_table(target)
    fn = _archive_batch(table, on_error, quarantine, history=history)
    return _start(checked, fn, checkpoint, trigger, available_now, report and (report, "keyed_records"))


def archive_shipper_logs_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    on_error: str = "fail", quarantine: str | None = None, shared: bool = False, history: str | None = None,
    report: str | None = None, trigger: str = "1 second", available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert the latest message per derived key from the shipper stream.

    Short messages are always skipped; ``on_error`` covers bad envelopes.
    ``shared``, ``history`` and ``report`` are as in ``archive_keyed_json_stream``;
    the progress reports count rows under ``shipper``.
    """
    raw = _dealt_records(spark, source, "shipper_records", max_files_per_trigger)
    checked = _observed(_kept(env.with_shipper_status(raw), on_error, "row_key", "message"), "shipper")
    table = shared_message_table(target).parts["shipper"] if shared else message_table(target)
    fn = _archive_batch(table, on_error, quarantine, (L.TOO_FEW_TOKENS,), history)
    return _start(checked, fn, checkpoint, trigger, available_now, report and (report, "shipper_records"))


# ------------------------------------------------------------------ full ingest

def ingest_dns_events_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    on_error: str = "fail", on_write_error: str = "fail", index_client=None, counter_client=None, cell_client=None,
    quarantine: str | None = None, keep_overwrites: bool = False, report: str | None = None,
    trigger: str = "1 second", tz: str = "UTC", available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The full ingest: per batch, events, then documents, then counters.

    ``dnsflow.plans.ingest.IngestOutputs`` reads them back and sends again what a
    client refused.  With ``keep_overwrites`` it also tells which event rows changed.
    ``report``: a folder for a ``batch_report``.
    """
    raw = _dealt_records(spark, source, "wrapped_records", max_files_per_trigger)
    outputs = IngestOutputs(target, index_client, counter_client, cell_client=cell_client)
    set_aside = _quarantine_writer(on_error, quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        set_aside(batch, batch_id)
        records = batch.drop("status", "value")
        outputs.write(ev.accepted_wrapped_lines(records, on_error=on_error, tz=tz), batch_id, on_write_error, keep_overwrites)

    checked = _kept(env.with_wrapped_status(raw), on_error, "envelope_status", "line")
    return _start(checked, write, checkpoint, trigger, available_now, report and (report, "wrapped_records"))


def ingest_resolver_lines_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    on_write_error: str = "fail", index_client=None, counter_client=None, quarantine: str | None = None,
    report: str | None = None, trigger: str = "1 second", tz: str = "UTC", available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Events, four-field documents and counters from bare resolver lines.

    Lines that are no accepted queries are skipped, and written to
    ``quarantine`` if it is given.  ``dnsflow.plans.ingest.line_outputs``
    reads the tables back.  ``report``: a folder for a ``batch_report``.
    """
    raw = _dealt_records(spark, source, "resolver_lines", max_files_per_trigger).select(*RECORD_KEY, "ingest_time", "value")
    outputs = line_outputs(target, index_client, counter_client)
    set_aside = _quarantine_writer("quarantine" if quarantine else "drop", quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        set_aside(batch, batch_id)
        accepted = batch.where(F.col("status") == L.OK).drop("status")
        outputs.write(ev.accepted_bare_lines(accepted, tz=tz), batch_id, on_write_error)

    checked = line_ops.with_line_status(raw).select(*raw.columns, "status")
    return _start(checked, write, checkpoint, trigger, available_now, report and (report, "resolver_lines"))


# ------------------------------------------------------------------ preview

def preview_rows(records: DataFrame, topic: str) -> DataFrame:
    """Raw records beside their extracted fields, for a person to read."""
    if topic == "resolver_lines":
        df = line_ops.positional_fields(line_ops.with_line_status(records)).withColumn(
            "fields", F.to_json(F.struct("epoch_text", "level", "client_ip", "query_name", "record_type"))
        )
    elif topic == "keyed_records":
        df = env.with_keyed_status(records).withColumn(
            "fields", F.to_json(F.struct("row_key", "message"))
        )
    elif topic == "shipper_records":
        df = env.with_shipper_status(records).withColumn(
            "fields", F.to_json(F.struct("shipped_at", "msg_type", "host", "client_ip",
                                         "query_name", "record_type", "row_key"))
        )
    elif topic == "wrapped_records":
        df = env.with_wrapped_status(records).withColumn("fields", F.to_json(F.struct("line")))
    else:
        raise ValueError(f"no preview for topic {topic!r}")
    return df.select(
        F.lit(topic).alias("topic"), "src_partition", "src_offset", "value", "status", "fields"
    )


def extraction_preview_stream(
    spark: SparkSession, source: str, topic: str, checkpoint: str,
    sink: str = "console", trigger: str = "1 second", available_now: bool = False,
    rows_per_batch: int = 2**31 - 1,
) -> StreamingQuery:
    """Print raw records and their extracted fields as batches arrive
    (``sink="memory"`` keeps them in a table named ``preview_<topic>``).

    ``source`` is a folder or a streaming DataFrame of topic records, as for the jobs."""
    rows = preview_rows(_records(spark, source, topic, None), topic)
    w = rows.writeStream.outputMode("append").format(sink).option("checkpointLocation", checkpoint)
    if sink == "console":
        w = w.option("truncate", "false").option("numRows", rows_per_batch)
    else:
        w = w.queryName(f"preview_{topic}")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()
