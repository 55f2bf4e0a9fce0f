"""Event rows, search documents and message history.

The event table holds one row per event row key
(``<epoch text>_<client>_<name>_<day>_<HH_mm>``); the key leaves out the
record type, so an ``A`` and an ``AAAA`` lookup in the same second share one
row while both still count.  Search documents are projections of the winning
event row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsflow.operators import envelopes as env
from dnsflow.operators import lines as lines_ops
from dnsflow.operators.aggregate import latest_by_key
from dnsflow.operators.policy import apply_policy
from dnsflow.operators.sequence import numbered_changes, with_previous

RECORD_ORDER = ["src_partition", "src_offset"]

# Fields of the two search documents: the full ingest job's six and the
# counting job's four (no hour or timestamp).
FULL_DOCUMENT = ("rokey", "date", "hour", "timestamp", "clientIp", "requestAddress")
SHORT_DOCUMENT = ("rokey", "date", "clientIp", "requestAddress")

# Offsets per ordering bucket: a hot key's history is cut into buckets of at
# most this many offsets of one partition, so no task sorts a whole key.
OFFSET_BUCKET = 1 << 16


def _with_row_key(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "row_key",
        lines_ops.event_row_key(
            F.col("epoch_text"), F.col("client_ip"), F.col("query_name"),
            F.col("day"), F.col("hour_minute"),
        ),
    )


def accepted_bare_lines(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Accepted resolver lines with ``row_key`` and ``message`` (copies kept)."""
    ok = lines_ops.accepted_lines(records, tz=tz).withColumnRenamed("value", "message")
    return _with_row_key(ok)


def accepted_wrapped_lines(records: DataFrame, on_error: str = "drop", tz: str = "UTC") -> DataFrame:
    """Accepted lines inside collector envelopes, with ``row_key`` and
    ``message`` (the unwrapped line).  ``on_error`` handles bad envelopes;
    lines that fail the line checks are always skipped."""
    df = env.with_unwrapped_line(records)
    df = apply_policy(df, on_error, status_col="envelope_status").drop("envelope_status")
    ok = lines_ops.accepted_lines(df, value_col="line", tz=tz).withColumnRenamed("line", "message")
    return _with_row_key(ok)


def event_columns(lines: DataFrame, epoch_name: str = "timestamp") -> list:
    """The seven event-table values of an accepted line."""
    return [
        F.col("day").alias("date"),
        F.col("hour_minute").alias("hour"),
        F.col("epoch_seconds").alias(epoch_name),
        F.col("client_ip").alias("clientIp"),
        F.col("query_name").alias("requestAddress"),
        F.col("ip_version").alias("ipVersion"),
        F.col("message"),
    ]


def event_rows(
    lines: DataFrame, epoch_name: str = "timestamp", order: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """One event row per row key, from its line with the greatest ``order``."""
    shaped = lines.select("row_key", *order, *event_columns(lines, epoch_name))
    values = ["date", "hour", epoch_name, "clientIp", "requestAddress", "ipVersion", "message"]
    picked = latest_by_key(shaped, "row_key", values, list(order))
    return picked.select("row_key", *values)


def documents(events: DataFrame, fields: Sequence[str] = FULL_DOCUMENT) -> DataFrame:
    """Search documents of event rows: ``rokey`` is the row key.

    A ``millisecond`` epoch column (the counting job's name) serves as the
    document's ``timestamp``.
    """
    df = events.withColumnRenamed("row_key", "rokey")
    if "timestamp" not in df.columns and "millisecond" in df.columns:
        df = df.withColumnRenamed("millisecond", "timestamp")
    return df.select(*fields)


def document_json(docs: DataFrame) -> DataFrame:
    """``rokey`` and the JSON body indexed for it (``timestamp`` as a number)."""
    return docs.select("rokey", F.to_json(F.struct(*docs.columns)).alias("doc"))


def message_versions(writes: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Writes that changed their key's message, numbered per key from 1.

    ``writes`` has one row per record: ``src_partition, src_offset,
    ingest_time, row_key, message``.  Changes are found and counted per (key,
    partition, offset bucket) and stitched across buckets, so a key written
    millions of times never lands in one task.
    """
    df = writes.withColumn("_ob", F.floor(F.col("src_offset") / F.lit(bucket)))
    versions = numbered_changes(df, ["row_key"], ["src_partition", "_ob"], ["src_offset", "ingest_time"], "message", "version")
    return versions.select(
        "row_key", F.col("version").cast("int").alias("version"), "src_partition", "src_offset",
        "ingest_time", "message", F.col("is_last").alias("is_current"),
    )


def overwrites(stored: DataFrame) -> DataFrame:
    """Stored lines whose message differs from the one they replaced.

    ``stored`` has one line per ``row_key`` and ``batch_id``, a second of arrivals.
    """
    line = [*RECORD_ORDER, "ip_version", "message"]
    # Accepted lines have a key.  The join to the previous day asks for one on one side only;
    # asked for on both, Spark reads ``stored`` once.
    by_day = stored.where("row_key IS NOT NULL").withColumn("arrival_day", F.floor(F.col("batch_id") / 86_400))
    changes = with_previous(by_day, ["row_key"], ["arrival_day"], ["batch_id"], line)
    return changes.where("message != prev_message").select(
        "row_key", "batch_id", *line, *(F.col(f"prev_{c}").alias(f"replaced_{c}") for c in line))

