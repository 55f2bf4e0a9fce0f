"""Operators on resolver log lines: tokenising, classifying, extracting.

The token array is produced once per row by a generator
(``explode(array(split(...)))``).  The generator is an optimisation barrier,
so Catalyst cannot push the status filter below it and copy the ``split``
into every predicate and projection that reads a token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsflow.functions import lines as L
from dnsflow.functions.timefmt import day_of, local_time_text, minute_label


def with_tokens(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``t``, the positional tokens of ``value_col``."""
    return df.select("*", F.explode(F.array(L.tokens(F.col(value_col)))).alias("t"))


def with_line_status(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``t``, ``epoch_value`` and ``status``: the counting job's verdict.

    The epoch value comes from a second generator so the digit check and the
    cast run once per row, shared by the status filter and the event fields.
    """
    df = with_tokens(df, value_col)
    epoch = L.epoch_value(L.chop_first_last(L.token(F.col("t"), 0)))
    df = df.select("*", F.explode(F.array(epoch)).alias("epoch_value"))
    return df.withColumn("status", L.line_status(F.col("t"), F.col("epoch_value")))


def line_status(records: DataFrame, value_col: str = "value") -> DataFrame:
    """``src_partition, src_offset, status`` for every row (copies kept)."""
    return with_line_status(records, value_col).select("src_partition", "src_offset", "status")


def positional_fields(df: DataFrame) -> DataFrame:
    """Add the raw positional fields of tokenised lines (column ``t``).

    Nothing is validated: ``example.net`` becomes ``example.ne`` and a token
    that is too short yields ``''``.
    """
    t = F.col("t")
    return df.select(
        "*",
        L.chop_first_last(L.token(t, 0)).alias("epoch_text"),
        L.chop_last(L.token(t, 2)).alias("level"),
        L.token(t, 3).alias("client_ip"),
        L.chop_last(L.token(t, 4)).alias("query_name"),
        L.token(t, 5).alias("record_type"),
    )


def query_log_fields(records: DataFrame) -> DataFrame:
    """Positional fields of every line with at least six tokens."""
    df = with_tokens(records).where(F.size("t") >= 6)
    return positional_fields(df).select(
        "src_partition", "src_offset", "epoch_text", "level", "client_ip",
        "query_name", "record_type", F.col("value").alias("message"),
    )


def info_lines(records: DataFrame) -> DataFrame:
    """Lines whose level token is ``info`` (the counting job's level filter).

    Only the level is tested here; epoch, token count and name come later.
    """
    t = F.col("t")
    df = with_tokens(records).where(
        F.col("value").isNotNull() & (F.size(t) >= 3) & (L.chop_last(L.token(t, 2)) == "info")
    )
    return df.select("src_partition", "src_offset", F.col("value").alias("message"))


def accepted_lines(df: DataFrame, value_col: str = "value", tz: str = "UTC") -> DataFrame:
    """Typed events of the lines the counting job accepts.

    Adds ``epoch_text, epoch_seconds, event_time, day, hour_minute, level,
    client_ip, query_name, record_type, ip_version`` to every input column,
    keeping only rows with status ``ok``.  Days and minutes are taken in
    ``tz``.  Copies are not removed; callers that count do that after
    projecting to the columns they need.
    """
    ok = with_line_status(df, value_col).where(F.col("status") == L.OK)
    ok = positional_fields(ok)
    ok = ok.withColumnRenamed("epoch_value", "epoch_seconds")
    ok = ok.withColumn("event_time", local_time_text(F.col("epoch_seconds"), tz))
    return ok.select(
        "*",
        day_of(F.col("event_time")).alias("day"),
        minute_label(F.col("event_time")).alias("hour_minute"),
        L.ip_version_label(F.col("record_type")).alias("ip_version"),
    ).drop("t", "status")


def dns_events(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """The nine-field DNS event of every accepted line, plus its position."""
    return accepted_lines(records, tz=tz).select(
        "src_partition", "src_offset", "epoch_seconds", "event_time", "day",
        "hour_minute", "level", "client_ip", "query_name", "ip_version",
        F.col("value").alias("message"),
    )


def time_buckets(records: DataFrame, tz: str) -> DataFrame:
    """Local time, day and minute of accepted lines in zone ``tz``."""
    return accepted_lines(records, tz=tz).select(
        "src_partition", "src_offset", "epoch_seconds", "event_time", "day", "hour_minute"
    )


def event_row_key(epoch_text, client_ip, query_name, day, hour_minute):
    """Event-table row key ``<epoch text>_<client>_<name>_<day>_<HH_mm>``.

    The key leaves out the record type, so an ``A`` and an ``AAAA`` lookup
    in the same second share one row.  ``concat`` (not ``concat_ws``) keeps
    a null part visible as a null key.
    """
    sep = F.lit("_")
    return F.concat(epoch_text, sep, client_ip, sep, query_name, sep, day, sep, hour_minute)
