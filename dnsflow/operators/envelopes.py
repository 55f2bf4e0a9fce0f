"""Operators on JSON envelopes: keyed records, shipper records, wrapped lines.

Each classifier adds a ``status`` column whose values follow the order in
which the jobs check an envelope, so a record gets the first reason it
fails.  The envelope is parsed once (``try_parse_json``) and every check
reads the resulting variant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsflow.functions import envelopes as J
from dnsflow.functions import lines as L
from dnsflow.operators.lines import with_line_status

# Keys the shipper job requires in every envelope.
SHIPPER_FIELDS = ("@timestamp", "msgType", "syslog_hostname", "message")


def _with_json(df: DataFrame) -> DataFrame:
    """Add ``_v``, the parsed ``value``.

    Of a key that an object repeats, the last value holds, as for the usual JSON
    readers; Spark's parser needs a session setting for that.  The generators
    keep Catalyst from copying the parser into every check of a field.
    """
    df.sparkSession.conf.set(J.REPEATED_KEYS, "true")
    pair = df.select("*", F.explode(F.array(J.marked(F.col("value")))).alias("_pair"))
    return pair.select(*df.columns, F.explode(F.array(J.sole_value(F.col("value"), F.col("_pair")))).alias("_v"))


# ---------------------------------------------------------------- keyed JSON

def with_keyed_status(records: DataFrame) -> DataFrame:
    """Add ``status``, ``row_key`` and ``message`` to keyed JSON records.

    ``row_key`` and ``message`` are set only when the status is ``ok``.
    """
    df = _with_json(records)
    v = F.col("_v")
    df = df.withColumn("_rk", J.field(v, "rowKey")).withColumn("_msg", J.field(v, "message"))
    rk, msg = F.col("_rk"), F.col("_msg")
    rk_text = J.string_value(rk)
    status = (
        F.when(~J.is_object(v), F.lit(J.BAD_JSON))
        .when(rk.isNull() | msg.isNull(), F.lit(J.MISSING_FIELD))
        .when(~J.is_string(rk) | ~J.is_string(msg), F.lit(J.WRONG_TYPE))
        .when(
            (F.octet_length(rk_text) == 0) | (F.octet_length(rk_text) > J.MAX_ROW_KEY_BYTES),
            F.lit(J.BAD_KEY),
        )
        .otherwise(F.lit(J.OK))
    )
    df = df.withColumn("status", status)
    ok = F.col("status") == J.OK
    return df.select(
        *records.columns,
        "status",
        F.when(ok, rk_text).alias("row_key"),
        F.when(ok, J.string_value(msg)).alias("message"),
    )


def keyed_json_status(records: DataFrame) -> DataFrame:
    return with_keyed_status(records).select("src_partition", "src_offset", "status")


def keyed_messages(records: DataFrame) -> DataFrame:
    """Accepted writes of the keyed topic as typed rows (copies kept)."""
    return (
        with_keyed_status(records)
        .where(F.col("status") == J.OK)
        .select("src_partition", "src_offset", "ingest_time", "row_key", "message")
    )


# ------------------------------------------------------------ shipper JSON

def with_shipper_status(records: DataFrame, keep_sender: bool = False) -> DataFrame:
    """Add ``status`` and the shipper fields to shipper envelopes.

    The message text is the decoded string, ``null`` for a JSON null and the
    JSON text of any other value.  Fields are read from the last four tokens
    of the message, so any syslog prefix is ignored.  Fields are set only for
    status ``ok``.  With ``keep_sender`` a ``sender`` column also carries the
    envelope's ``syslog_hostname`` whatever the status, so rejected records
    can be traced to the host that sent them.
    """
    df = _with_json(records)
    v = F.col("_v")
    for k in SHIPPER_FIELDS:
        df = df.withColumn("_f_" + k, J.field(v, k))
    missing = None
    for k in SHIPPER_FIELDS:
        cond = F.col("_f_" + k).isNull()
        missing = cond if missing is None else (missing | cond)
    df = df.withColumn("_text", J.text_value(F.col("_f_message")))
    df = df.select("*", F.explode(F.array(L.tokens(F.col("_text")))).alias("t"))
    status = (
        F.when(~J.is_object(v), F.lit(J.BAD_JSON))
        .when(missing, F.lit(J.MISSING_FIELD))
        .when(F.size("t") < 4, F.lit(L.TOO_FEW_TOKENS))
        .otherwise(F.lit(J.OK))
    )
    df = df.withColumn("status", status)
    ok = F.col("status") == J.OK
    t = F.col("t")
    record_type = F.try_element_at(t, F.lit(-2))
    shipped_at = J.text_value(F.col("_f_@timestamp"))
    client_ip = F.try_element_at(t, F.lit(-4))
    query_name = F.try_element_at(t, F.lit(-3))
    sep = F.lit("_")
    row_key = F.concat(shipped_at, sep, client_ip, sep, query_name, sep,
                       L.ip_version_label(record_type, upper=True))
    return df.select(
        *records.columns,
        "status",
        F.when(ok, shipped_at).alias("shipped_at"),
        F.when(ok, J.text_value(F.col("_f_msgType"), None)).alias("msg_type"),
        F.when(ok, J.text_value(F.col("_f_syslog_hostname"), None)).alias("host"),
        F.when(ok, client_ip).alias("client_ip"),
        F.when(ok, query_name).alias("query_name"),
        F.when(ok, record_type).alias("record_type"),
        F.when(ok, row_key).alias("row_key"),
        F.when(ok, F.col("_text")).alias("message"),
        *([J.text_value(F.col("_f_syslog_hostname"), None).alias("sender")] if keep_sender else []),
    )


def shipper_json_status(records: DataFrame) -> DataFrame:
    return with_shipper_status(records).select("src_partition", "src_offset", "status")


def shipper_events(records: DataFrame) -> DataFrame:
    """Typed rows of accepted shipper envelopes (copies kept)."""
    return with_shipper_status(records).where(F.col("status") == J.OK).select(
        "src_partition", "src_offset", "ingest_time", "shipped_at", "msg_type", "host",
        "client_ip", "query_name", "record_type", "row_key", "message",
    )


# ----------------------------------------------------------- wrapped lines

def with_unwrapped_line(records: DataFrame) -> DataFrame:
    """Add ``envelope_status`` and ``line``, the resolver line inside a
    collector envelope (set only when the envelope is usable).

    Records that have both already are not parsed again."""
    if {"envelope_status", "line"} <= set(records.columns):
        return records
    df = _with_json(records)
    v = F.col("_v")
    df = df.withColumn("_msg", J.field(v, "message"))
    msg = F.col("_msg")
    status = (
        F.when(~J.is_object(v), F.lit(J.BAD_JSON))
        .when(msg.isNull(), F.lit(J.MISSING_FIELD))
        .when(~J.is_string(msg), F.lit(J.WRONG_TYPE))
        .otherwise(F.lit(J.OK))
    )
    df = df.withColumn("envelope_status", status)
    return df.select(
        *records.columns,
        "envelope_status",
        F.when(F.col("envelope_status") == J.OK, J.string_value(msg)).alias("line"),
    )


def unwrap_lines(records: DataFrame) -> DataFrame:
    return with_unwrapped_line(records).select(
        "src_partition", "src_offset", F.col("envelope_status").alias("status"), "line"
    )


def with_wrapped_status(records: DataFrame) -> DataFrame:
    """Add ``status``: the envelope reason, else the line's own status."""
    df = with_line_status(with_unwrapped_line(records), "line")
    return df.withColumn(
        "status",
        F.when(F.col("envelope_status") != J.OK, F.col("envelope_status")).otherwise(F.col("status")),
    ).drop("t")


# --------------------------------------------------------- field inventory

def object_members(records: DataFrame) -> DataFrame:
    """One row per top-level member of every record that is a JSON object:
    ``src_partition, src_offset, field, is_null``."""
    df = _with_json(records).where(J.is_object(F.col("_v")))
    df = df.select(
        "src_partition", "src_offset",
        F.explode(J.members(F.col("_v"))).alias("field", "_value"),
    )
    return df.select(
        "src_partition", "src_offset", "field", F.is_variant_null("_value").alias("is_null")
    )
