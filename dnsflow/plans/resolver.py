"""Reports over the resolver line topic (``resolver_lines``).

Every report starts from the accepted lines of the counting job, one row per
record, projected to the columns it needs before records are de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsflow.functions import lines as L
from dnsflow.functions.pseudonyms import keyed_token
from dnsflow.functions.timefmt import instant, utc_day
from dnsflow.operators import graph, habits, reports
from dnsflow.operators import lines as ops
from dnsflow.operators.aggregate import counter_rows, increment_rows
from dnsflow.sources import distinct_records, read_table

TOPIC = "resolver_lines"


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TOPIC)


def accepted_events(spark: SparkSession, source_dir: str, columns, tz: str = "UTC") -> DataFrame:
    """Accepted lines, one row per record, projected to ``columns``."""
    ev = ops.accepted_lines(_records(spark, source_dir), tz=tz)
    return distinct_records(ev.select("src_partition", "src_offset", *columns))


def accepted_lines_any(spark: SparkSession, source_dir: str, columns) -> DataFrame:
    """Accepted lines with copies kept, for results that copies cannot change
    (distinct counts, latest-by-key, set membership)."""
    return ops.accepted_lines(_records(spark, source_dir)).select(*columns)


# ------------------------------------------------------------- counting job

def count_dns_queries(spark: SparkSession, source_dir: str, tz: str = "UTC") -> DataFrame:
    """Daily and all-time counters of accepted query lines."""
    return counter_rows(accepted_events(spark, source_dir, ["day"], tz))


def count_dns_queries_shanghai(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily counters with days in Asia/Shanghai (UTC+8)."""
    return count_dns_queries(spark, source_dir, tz="Asia/Shanghai")


def query_line_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_records(ops.line_status(_records(spark, source_dir)))


def query_log_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_records(ops.query_log_fields(_records(spark, source_dir)))


def info_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_records(ops.info_lines(_records(spark, source_dir)))


def dns_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_records(ops.dns_events(_records(spark, source_dir)))


def time_buckets(spark: SparkSession, source_dir: str, tz: str = "America/New_York") -> DataFrame:
    return distinct_records(ops.time_buckets(_records(spark, source_dir), tz))


def quarantine_query_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected lines with their reason, instead of silently losing them."""
    df = ops.with_line_status(_records(spark, source_dir)).where(F.col("status") != L.OK)
    return distinct_records(df.select("src_partition", "src_offset", "ingest_time", "value", "status"))


# ------------------------------------------------------------------ reports

def daily_counts_by_ip_version(spark, source_dir):
    return reports.counts_by(accepted_events(spark, source_dir, ["day", "ip_version"]), "day", "ip_version")


def minute_counts(spark, source_dir):
    return reports.counts_by(accepted_events(spark, source_dir, ["day", "hour_minute"]), "day", "hour_minute")


def record_type_counts_daily(spark, source_dir):
    return reports.counts_by(accepted_events(spark, source_dir, ["day", "record_type"]), "day", "record_type")


def record_type_labels(spark, source_dir):
    counts = reports.counts_by(accepted_events(spark, source_dir, ["record_type"]), "record_type")
    rt = F.col("record_type")
    return counts.select(
        "record_type", L.ip_version_label(rt).alias("ip_version"),
        L.ip_version_label(rt, upper=True).alias("shipper_label"), "n",
    )


def _levelled_lines(spark, source_dir):
    """Lines with a readable epoch and ``level``."""
    df = ops.with_line_status(_records(spark, source_dir))
    t2 = L.token(F.col("t"), 2)
    df = df.where((F.size("t") >= 3) & (F.length(t2) > 0) & L.valid_epoch(F.col("epoch_value")))
    return df.withColumn("level", L.chop_last(t2))


def level_counts_daily(spark, source_dir):
    """Volume per day and level over lines with a readable epoch and level."""
    df = _levelled_lines(spark, source_dir).select("src_partition", "src_offset", utc_day(F.col("epoch_value")).alias("day"), "level")
    return reports.counts_by(distinct_records(df), "day", "level")


def resolver_fault_messages(spark, source_dir):
    """What errors and warnings say, with numbers masked, how often, and since when."""
    faults = _levelled_lines(spark, source_dir).where(F.col("level").isin("error", "warning"))
    text = F.array_join(F.slice("t", 4, F.greatest(F.size("t") - 3, F.lit(0))), " ")
    faults = distinct_records(faults.select(
        "src_partition", "src_offset", "level", F.regexp_replace(text, "[0-9]+", "#").alias("pattern"), "epoch_value"))
    return faults.groupBy("level", "pattern").agg(
        F.count(F.lit(1)).alias("n_lines"), instant(F.min("epoch_value")).alias("first_seen"), instant(F.max("epoch_value")).alias("last_seen"))


def lookalike_zones(spark, source_dir):
    """Zones that are one typing error away from a zone with more clients."""
    whole = F.endswith(L.token(L.tokens(F.col("value")), 4), F.lit("."))
    lines = ops.accepted_lines(_records(spark, source_dir)).where(whole)
    return reports.lookalikes(lines.select(reports.zone_of(F.col("query_name")).alias("zone"), "client_ip"))


def top_query_names_daily(spark, source_dir):
    ev = accepted_events(spark, source_dir, ["day", "query_name"])
    return reports.top_per_group(reports.counts_by(ev, "day", "query_name"), "day", "query_name")


def top_clients_daily(spark, source_dir):
    ev = accepted_events(spark, source_dir, ["day", "client_ip"])
    return reports.top_per_group(reports.counts_by(ev, "day", "client_ip"), "day", "client_ip")


def distinct_clients_daily(spark, source_dir):
    ev = accepted_events(spark, source_dir, ["day", "client_ip"])
    return reports.distinct_per_day(ev, "client_ip", "n_clients")


def approx_distinct_clients_daily(spark, source_dir):
    ev = accepted_lines_any(spark, source_dir, ["day", "client_ip"])
    return reports.approx_distinct_per_day(ev, "client_ip", "approx_clients")


def approx_distinct_names_daily(spark, source_dir):
    ev = accepted_lines_any(spark, source_dir, ["day", "query_name"])
    return reports.approx_distinct_per_day(ev, "query_name", "approx_names")


def late_line_counts(spark, source_dir):
    return reports.late_line_counts(accepted_events(spark, source_dir, ["day", "ingest_time"]))


def daily_count_revisions(spark, source_dir):
    return reports.daily_count_revisions(accepted_events(spark, source_dir, ["day", "ingest_time"]))


def first_seen_query_names(spark, source_dir):
    return reports.first_seen_names(accepted_events(spark, source_dir, ["day", "query_name", "client_ip"]))


def ingest_lag_quantiles(spark, source_dir):
    return reports.lag_quantiles(accepted_events(spark, source_dir, ["day", "epoch_seconds", "ingest_time"]))


def heavy_hitter_names(spark, source_dir):
    return reports.heavy_hitters(accepted_events(spark, source_dir, ["query_name"]), "query_name")


def peak_second_daily(spark, source_dir):
    return reports.peak_second(accepted_events(spark, source_dir, ["day", "epoch_seconds"]))


def dual_stack_lookups_daily(spark, source_dir):
    ev = accepted_lines_any(spark, source_dir, ["epoch_seconds", "client_ip", "query_name", "record_type"])
    return reports.dual_stack_lookups(ev)


def client_record_type_mix(spark, source_dir):
    """Per client and UTC day, how its lookups split between A, AAAA and
    other record types."""
    return reports.record_type_mix(accepted_events(spark, source_dir, ["client_ip", "day", "record_type"]))


def client_last_seen(spark, source_dir):
    ev = accepted_events(spark, source_dir, ["epoch_seconds", "client_ip", "query_name", "record_type"])
    return reports.client_last_seen(ev)


def new_clients_daily(spark, source_dir):
    return reports.new_clients(accepted_lines_any(spark, source_dir, ["day", "client_ip"]))


def name_counts_case_folded(spark, source_dir):
    return reports.case_folded_names(accepted_events(spark, source_dir, ["query_name", "client_ip"]))


def zone_counts_daily(spark, source_dir):
    return reports.zone_counts(accepted_events(spark, source_dir, ["day", "query_name", "client_ip"]))


def client_sessions(spark, source_dir, gap_seconds: int = 1800):
    ev = accepted_events(spark, source_dir, ["client_ip", "epoch_seconds", "query_name"])
    return reports.sessions(ev, gap_seconds)


def client_burst_windows(spark, source_dir, width: int = 300, step: int = 60, min_lines: int = 10):
    ev = accepted_events(spark, source_dir, ["client_ip", "epoch_seconds"])
    return reports.burst_windows(ev, width, step, min_lines)


def client_name_components(spark, source_dir):
    return graph.components(accepted_lines_any(spark, source_dir, ["client_ip", "query_name"]))


def client_volume_anomalies(spark, source_dir):
    return reports.volume_anomalies(accepted_events(spark, source_dir, ["client_ip", "day"]))


def counter_increment_commands(spark, source_dir):
    """What each second of arrivals adds to the query counters."""
    return increment_rows(accepted_events(spark, source_dir, ["day", "ingest_time"]))


def lookup_regularity(spark, source_dir):
    """How evenly a client's lookups of a name are spaced, to find machines that call home on a timer."""
    return habits.lookup_regularity(accepted_lines_any(spark, source_dir, ["client_ip", "query_name", "epoch_seconds"]))


def names_looked_up_together(spark, source_dir, window: int = 10):
    """Pairs of names that clients look up within seconds of each other."""
    return habits.names_together(accepted_lines_any(spark, source_dir, ["client_ip", "query_name", "epoch_seconds"]), window)


def tunnel_indicators(spark, source_dir):
    """Number and randomness of the subdomains a client asks for, per zone."""
    return habits.tunnel_indicators(accepted_events(spark, source_dir, ["client_ip", "query_name"]))


def pseudonymous_events(spark, source_dir, secret: bytes):
    """Query events for sharing: client addresses become tokens keyed by ``secret``.

    Names of reverse lookups hold addresses and are cut to their zone.  Lines
    whose name does not end in a dot may have an address in the wrong column
    and are left out.
    """
    events = ops.accepted_lines(_records(spark, source_dir))
    events = events.where(L.token(L.tokens(F.col("value")), 4).endswith("."))
    name = F.col("query_name")
    for zone in ("in-addr.arpa", "ip6.arpa"):
        name = F.when(F.lower("query_name").endswith(f".{zone}"), zone).otherwise(name)
    return distinct_records(events.select(
        "src_partition", "src_offset", "epoch_seconds", keyed_token(F.col("client_ip"), secret).alias("client_token"),
        name.alias("query_name"), "ip_version"))
