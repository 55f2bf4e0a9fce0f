"""Readers for the raw topic tables.

Every topic is landed with the same position columns: ``src_partition`` (the
topic partition), ``src_offset`` (position within it) and ``ingest_time``
(when the topic accepted the record).  A record is identified by
``(src_partition, src_offset)``; a landing batch written twice repeats whole
rows, so two rows with the same pair are the same record.  A payload the
producer sent twice sits at two offsets and is two records.

Tables are read with fixed schemas (nothing is inferred), which lets the
Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = (
    "src_partition INT, src_offset BIGINT, ingest_time TIMESTAMP, msg_key STRING, value STRING"
)
COUNTER_SCHEMA = (
    "src_partition INT, src_offset BIGINT, ingest_time TIMESTAMP, counter_key STRING, amount INT"
)

TRACE_SCHEMA = (
    "src_partition INT, src_offset BIGINT, ingest_time TIMESTAMP, path STRING, "
    "origin_host STRING, origin_line BIGINT, value STRING"
)

# The four topics whose payload is one text value.
TEXT_TOPICS = ("resolver_lines", "keyed_records", "shipper_records", "wrapped_records")

RECORD_KEY = ["src_partition", "src_offset"]


def table_path(source_dir: str, name: str) -> str:
    """Location of topic table ``name`` under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> str:
    return {"counter_increments": COUNTER_SCHEMA, "traced_records": TRACE_SCHEMA}.get(name, TOPIC_SCHEMA)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch DataFrame of topic table ``name``, with its fixed schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(source_dir, name))


def read_stream(
    spark: SparkSession,
    path: str,
    name: str = "resolver_lines",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame over Parquet files of one topic at ``path``.

    New files under ``path`` become new micro-batches; ``max_files_per_trigger``
    caps the files read per batch so batch size stays bounded after a
    backlog builds up.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def kafka_records(df: DataFrame) -> DataFrame:
    """Shape a Kafka source (``key, value, topic, partition, offset,
    timestamp, ...``) as topic records: the position columns, the broker's
    timestamp as ``ingest_time``, and key and value decoded as UTF-8.
    A ``counter_increments`` topic must still be parsed by its producer's
    format; this covers the four text topics."""
    return df.select(
        F.col("partition").cast("int").alias("src_partition"),
        F.col("offset").cast("bigint").alias("src_offset"),
        F.col("timestamp").cast("timestamp").alias("ingest_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_log_stream(
    spark: SparkSession,
    format: str = "kafka",
    options: dict[str, str] | None = None,
    name: str = "resolver_lines",
) -> DataFrame:
    """Subscribe to a log topic as a stream of topic records.

    ``format="kafka"`` needs Spark's Kafka connector on the classpath and
    options such as ``kafka.bootstrap.servers`` and ``subscribe``; reading
    starts at the latest offsets unless ``startingOffsets`` says otherwise,
    and ``maxOffsetsPerTrigger`` bounds each micro-batch.  Any other format
    is read as a file stream of topic tables from ``options["path"]``.
    """
    options = dict(options or {})
    if format == "kafka":
        options.setdefault("startingOffsets", "latest")
        return kafka_records(spark.readStream.format("kafka").options(**options).load())
    path = options.pop("path")
    return spark.readStream.format(format).schema(schema_of(name)).options(**options).load(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: drop repeated copies of ``(src_partition, src_offset)``.

    Copies of a record are identical rows, and every column a report derives
    from them is a deterministic function of the row, so a plain ``distinct``
    over the projected columns removes exactly the copies.  It plans as a
    hash aggregate with no buffers (``dropDuplicates`` on a subset keeps the
    other columns with ``first`` and falls back to sorting on strings).  Run
    it after filtering and projecting so the shuffle carries only what the
    report needs.
    """
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"record position columns missing: {missing}")
    return df.distinct()
