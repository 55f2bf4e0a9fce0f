"""Exports of the message and event tables, and the guarded fan-out run.

``message_cells``, ``event_cells`` and ``search_document_json`` return the
exact payloads the wide-column store and the search index receive; pass them
to ``dnsflow.sinks.exports.export_cells`` / ``index_documents`` with a client
factory to send them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsflow.operators import events as ev
from dnsflow.plans import envelopes as plans
from dnsflow.plans.ingest import IngestOutputs
from dnsflow.sinks import exports
from dnsflow.sinks.paths import run_dir
from dnsflow.sources import distinct_records, read_table


def message_cells(spark, source_dir):
    return exports.message_cells(plans.archive_keyed_json(spark, source_dir, "drop"))


def event_cells(spark, source_dir):
    return exports.event_cells(plans.ingest_dns_events(spark, source_dir, "drop"), "timestamp")


def search_document_json(spark, source_dir):
    return ev.document_json(plans.ingest_dns_documents(spark, source_dir))


def bulk_load_events(spark: SparkSession, source_dir: str, files: int = 16, target: str | None = None, cell_client=None) -> DataFrame:
    """Write the event table's cells to ``files`` sorted files over separate key ranges, and load them.

    Row keys start with the time, so events written as they come all reach the same
    region of a wide-column store.  Here every file is a range of keys of its own, and the
    files are loaded side by side: with ``cell_client`` (see ``dnsflow.sinks.exports.put_cells``)
    each task sends whole files in order.  One row per file: its range and size.
    """
    target = target or run_dir(spark, "event_cells")
    events = plans.ingest_dns_events(spark, source_dir, "drop").repartitionByRange(files, "row_key")
    cells = exports.event_cells(events).withColumn("range", F.spark_partition_id())
    cells.sortWithinPartitions("row", "qualifier").write.parquet(target)
    stored = spark.read.parquet(target)
    if cell_client is not None:
        in_order = stored.repartition(files, "range").sortWithinPartitions("row", "qualifier")
        exports.export_cells(in_order, cell_client)
    ranges = stored.groupBy("range").agg(
        F.min("row").alias("first"), F.max("row").alias("last"), F.count_distinct("row").alias("n_rows"), F.count(F.lit(1)).alias("n_cells"))
    numbered = ranges.agg(F.sort_array(F.collect_list(F.struct("first", "last", "n_rows", "n_cells"))).alias("files"))
    return numbered.select(F.posexplode("files").alias("file_no", "file")).select(
        "file_no", F.decode("file.first", "UTF-8").alias("first_key"), F.decode("file.last", "UTF-8").alias("last_key"),
        "file.n_rows", "file.n_cells")


def guarded_fan_out(spark: SparkSession, source_dir: str, root: str | None = None, **clients) -> DataFrame:
    """Run the full ingest over the whole table as one batch: event table, documents and counters in turn.

    Clients, as ``IngestOutputs`` takes them, get the rows too.  A failed send is
    skipped and its rows stay in the outbox.  One row per output: the rows it holds
    and those skipped.
    """
    outputs = IngestOutputs(root or run_dir(spark, "guarded_fan_out"), **clients)
    lines = distinct_records(ev.accepted_wrapped_lines(read_table(spark, source_dir, "wrapped_records")))
    skipped = outputs.write(lines, 0, "skip")
    skipped["events"] = skipped.pop("cells", 0)
    held = {"events": outputs.read_events(spark), "documents": outputs.read_documents(spark), "counters": outputs.read_counters(spark)}
    rows = [table.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("output"), "n_rows", F.lit(skipped.get(name, 0)).cast("long").alias("n_skipped")) for name, table in held.items()]
    return reduce(DataFrame.unionByName, rows)
