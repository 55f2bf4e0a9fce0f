"""Reports over the two-sided resolver log (``lookup_lines``): replies, latency and outages.

Every function takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsflow.operators import lookups as ops
from dnsflow.sinks.paths import run_dir
from dnsflow.sources import distinct_records, read_table


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "lookup_lines")


def _replies(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    replies = ops.lookup_events(_records(spark, source_dir)).where("side = 'reply'")
    return distinct_records(replies.select("src_partition", "src_offset", *columns))


def ingest_lookup_log(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed query and reply events; other lines go unchanged to a new table at ``quarantine``.

    Without ``quarantine`` that table gets a folder of its own under the
    session's checkpoint folder.
    """
    records = _records(spark, source_dir)
    rejected = distinct_records(ops.rejected_lines(records))
    rejected.write.parquet(quarantine or run_dir(spark, "rejected_lookup_lines"))
    return distinct_records(ops.lookup_events(records))


def response_codes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replies per UTC day and zone, and the shares that name no host or failed."""
    return ops.response_codes(_replies(spark, source_dir, "epoch_seconds", "query_name", "response_code"))


def slow_zones(spark: SparkSession, source_dir: str, slow: float = 1.0) -> DataFrame:
    """Latency per zone of the lookups that the cache could not answer."""
    return ops.slow_zones(_replies(spark, source_dir, "query_name", "from_cache", "latency_seconds"), slow)


def unanswered_lookups(spark: SparkSession, source_dir: str, wait: int = 5) -> DataFrame:
    """Queries that got no reply within ``wait`` seconds."""
    return distinct_records(ops.unanswered(ops.lookup_events(_records(spark, source_dir)), wait))


def generated_name_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients that ask for names that don't exist, and how unlike known names these look."""
    return ops.generated_names(_replies(spark, source_dir, "client_ip", "query_name", "response_code"))
