"""Jobs and reports over whole topics: landing, coverage, quality, counters.

``counter_increments`` carries ``counter_key`` and ``amount`` instead of a
text payload; the running-sum reports read it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql import Window

from dnsflow.functions.timefmt import utc_date_of
from dnsflow.operators import envelopes as env
from dnsflow.operators import lines as line_ops
from dnsflow.operators.aggregate import running_sum as sum_by_key
from dnsflow.plans.resolver import count_dns_queries
from dnsflow.sinks.paths import run_dir
from dnsflow.sources import TEXT_TOPICS, distinct_records, read_table

ALL_TOPICS = TEXT_TOPICS + ("counter_increments",)


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _text_topics(spark: SparkSession, source_dir: str, columns) -> DataFrame:
    return _union(
        read_table(spark, source_dir, t).select(F.lit(t).alias("topic"), *columns)
        for t in TEXT_TOPICS
    )


# ------------------------------------------------------------------ landing

LANDED_COLUMNS = ["topic", "src_partition", "src_offset", "ingest_time", "ingest_day", "msg_key", "value"]


def landed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four text topics as one DataFrame, each record once."""
    df = _text_topics(spark, source_dir, ["src_partition", "src_offset", "ingest_time", "msg_key", "value"])
    df = df.withColumn("ingest_day", utc_date_of(F.col("ingest_time")))
    return df.select(*LANDED_COLUMNS).distinct()


def land_topic_records(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Land the text topics in one Parquet table partitioned by topic and
    arrival day, and return the landed table.

    Copies are removed before writing.  ``rebalance`` lets adaptive
    execution cut each (topic, day) into files of the advisory size, so a
    hot day is written by many tasks and a quiet one by few.  Records whose
    topic position is in the table already are left out, so a run over the
    same or overlapping records adds only what is new.
    """
    if target is None:
        target, known = run_dir(spark, "landed_topics"), None
    else:
        known = _landed_positions(spark, target)
    landed = landed_records(spark, source_dir)
    if known is not None:
        landed = landed.join(known, known.columns, "left_anti").select(*LANDED_COLUMNS)
    landed = landed.hint("rebalance", "topic", "ingest_day")
    landed.write.mode("append").partitionBy("topic", "ingest_day").parquet(target)
    return read_landed(spark, target)


def _landed_positions(spark: SparkSession, target: str) -> DataFrame | None:
    """Topic positions in the landed table; null where there is no table yet."""
    try:
        landed = read_landed(spark, target)
    except AnalysisException:
        return None
    return landed.select("topic", "ingest_day", "src_partition", "src_offset")


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    schema = (
        "src_partition INT, src_offset BIGINT, ingest_time TIMESTAMP, msg_key STRING, "
        "value STRING, topic STRING, ingest_day DATE"
    )
    return spark.read.schema(schema).parquet(target).select(*LANDED_COLUMNS)


# ------------------------------------------------------------ topic quality

def duplicate_payloads(spark, source_dir):
    """Per topic: records, null payloads and distinct payloads."""
    recs = _text_topics(spark, source_dir, ["src_partition", "src_offset", "value"]).distinct()
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.count_distinct("value").alias("n_distinct_values"),
    )


def record_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """``topic, src_partition, src_offset, status`` for every record (copies kept)."""
    parts = [
        line_ops.line_status(read_table(spark, source_dir, "resolver_lines")).withColumn(
            "topic", F.lit("resolver_lines")
        ),
        env.keyed_json_status(read_table(spark, source_dir, "keyed_records")).withColumn(
            "topic", F.lit("keyed_records")
        ),
        env.shipper_json_status(read_table(spark, source_dir, "shipper_records")).withColumn(
            "topic", F.lit("shipper_records")
        ),
        env.with_wrapped_status(read_table(spark, source_dir, "wrapped_records")).select(
            "src_partition", "src_offset", "status", F.lit("wrapped_records").alias("topic")
        ),
    ]
    return _union(p.select("topic", "src_partition", "src_offset", "status") for p in parts)


def reject_counts(spark, source_dir):
    """Accepted and rejected records per topic and status."""
    recs = record_statuses(spark, source_dir).distinct()
    return recs.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("n"))


def ingest_batch_report(spark, source_dir):
    """Records per second of arrivals (``batch_id``), topic and status.

    The ingest streams keep the same counts as they run.
    """
    arrivals = _text_topics(spark, source_dir, ["src_partition", "src_offset", F.unix_seconds("ingest_time").alias("batch_id")])
    recs = record_statuses(spark, source_dir).distinct().join(arrivals.distinct(), ["topic", "src_partition", "src_offset"])
    return recs.groupBy("batch_id", "topic", "status").agg(F.count(F.lit(1)).alias("n"))


def topic_offset_coverage(spark, source_dir):
    """Per topic partition: offsets landed, records present and gaps."""
    rows = _union(
        read_table(spark, source_dir, t).select(F.lit(t).alias("topic"), "src_partition", "src_offset")
        for t in ALL_TOPICS
    )
    cov = rows.groupBy("topic", "src_partition").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("src_offset").alias("n_records"),
        F.min("src_offset").alias("min_offset"),
        F.max("src_offset").alias("max_offset"),
    )
    return cov.withColumn(
        "n_missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")
    )


# ------------------------------------------------------------ running sums

def _increments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per increment record."""
    return distinct_records(
        read_table(spark, source_dir, "counter_increments").select(
            "src_partition", "src_offset", "ingest_time", "counter_key", "amount"
        )
    )


def running_sum(spark, source_dir):
    """64-bit total per counter key over all increment records."""
    return sum_by_key(_increments(spark, source_dir))


def counter_store_audit(spark, source_dir):
    """Query counters summed from increments beside a recount of the log lines."""
    stored = running_sum(spark, source_dir).where(F.startswith("counter_key", F.lit("dns:"))).withColumnRenamed("total", "stored")
    counted = count_dns_queries(spark, source_dir).withColumnRenamed("n", "counted")
    drift = F.coalesce("stored", F.lit(0)) - F.coalesce("counted", F.lit(0))
    return stored.join(counted, "counter_key", "full").select("counter_key", "stored", "counted", drift.alias("drift"))


def running_sum_daily_snapshots(spark, source_dir):
    """Total of each key at the end of every UTC arrival day with increments.

    Increments are summed per (key, day) first; the running total is a
    window over at most one row per day of a key.
    """
    inc = _increments(spark, source_dir).withColumn("day", utc_date_of(F.col("ingest_time")))
    daily = inc.groupBy("counter_key", "day").agg(
        F.sum(F.coalesce(F.col("amount").cast("bigint"), F.lit(0).cast("bigint"))).alias("total")
    )
    w = Window.partitionBy("counter_key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("counter_key", "day", F.sum("total").over(w).cast("bigint").alias("total"))


def counter_family(key) -> F.Column:
    """Part of a counter key before its first ``:``; the whole key without one."""
    return F.substring_index(key, ":", 1)


def running_sum_by_family(spark, source_dir):
    inc = _increments(spark, source_dir)
    return inc.groupBy(counter_family(F.col("counter_key")).alias("family")).agg(
        F.count_distinct("counter_key").alias("n_keys"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.coalesce(F.col("amount").cast("bigint"), F.lit(0).cast("bigint"))).alias("total"),
    )



def extraction_preview(spark, source_dir):
    """Raw records of the resolver, keyed and shipper topics beside the
    fields the jobs extract from them and their status (batch form of the
    streaming console preview)."""
    from dnsflow.streaming.jobs import preview_rows

    frames = [
        preview_rows(read_table(spark, source_dir, t), t)
        for t in ("resolver_lines", "keyed_records", "shipper_records")
    ]
    return distinct_records(_union(frames))
