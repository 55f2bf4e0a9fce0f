"""Topic tables: schemas, batch and stream readers, record identity."""

from dnsflow.sources.topics import (
    COUNTER_SCHEMA,
    RECORD_KEY,
    TEXT_TOPICS,
    TOPIC_SCHEMA,
    distinct_records,
    kafka_records,
    read_log_stream,
    read_stream,
    read_table,
    table_path,
)

__all__ = [
    "COUNTER_SCHEMA",
    "RECORD_KEY",
    "TEXT_TOPICS",
    "TOPIC_SCHEMA",
    "distinct_records",
    "kafka_records",
    "read_log_stream",
    "read_stream",
    "read_table",
    "table_path",
]
