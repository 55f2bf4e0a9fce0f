"""Event table, search documents and counters of one batch of accepted lines.

Used as is by the batch run (the whole table as batch 0) and by the stream,
which calls ``IngestOutputs.write`` from ``foreachBatch``.  Batch ids order
the writes, so a later micro-batch wins over an earlier one, then the
greater partition and offset.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsflow.operators import events as ev
from dnsflow.operators.aggregate import counter_rows
from dnsflow.sinks import exports
from dnsflow.sinks.outbox import WRITE_POLICIES, Outbox, refused_keys
from dnsflow.sinks.tables import KeyedTable, SummedTable

log = logging.getLogger(__name__)

ORDER = ["src_partition", "src_offset"]
# What a client is called with, by store.
SENDERS = {"cells": exports.put_cells, "documents": exports.put_documents, "counters": exports.set_counters}
KEYS = {"cells": "row_key", "documents": "rokey", "counters": "counter_key"}


class IngestOutputs:
    """Event table, document table and counters of one ingest job under ``root``.

    ``cell_client``, ``index_client`` and ``counter_client`` optionally also send
    each batch's rows to a wide-column store, a search index and a counter
    store (factories, see ``dnsflow.sinks.exports``).  The event table stores the
    epoch as ``epoch_name``; documents have the fields of ``document``.
    """

    def __init__(self, root: str, index_client=None, counter_client=None,
                 epoch_name: str = "timestamp", document: tuple[str, ...] = ev.FULL_DOCUMENT, cell_client=None):
        self.root = root.rstrip("/")
        self.epoch_name = epoch_name
        self.document = document
        self.event_values = ["date", "hour", epoch_name, "clientIp", "requestAddress", "ipVersion", "message"]
        self.document_values = [f for f in document if f != "rokey"]
        self.events = KeyedTable(f"{self.root}/events", "row_key", self.event_values, ORDER)
        self.documents = KeyedTable(f"{self.root}/documents", "rokey", self.document_values, ORDER)
        self.counters = SummedTable(f"{self.root}/counters")
        # One line per event row and second of arrivals, whatever the micro-batches.
        self.stored_lines = KeyedTable(f"{self.root}/stored_lines", ["row_key", "batch_id"],
                                       [*ORDER, "ip_version", "message"], ["line_order"], by_batch=False)
        self.outbox = Outbox(f"{self.root}/outbox")
        self.clients = {name: client for name, client in (
            ("cells", cell_client), ("documents", index_client), ("counters", counter_client)) if client is not None}

    def _tables(self, lines: DataFrame, batch_id: int, keep_overwrites: bool) -> None:
        rows = lines.select("row_key", *ORDER, *ev.event_columns(lines, self.epoch_name))
        self.events.upsert(rows, batch_id)
        documents = rows.withColumnsRenamed({"row_key": "rokey", self.epoch_name: "timestamp"})
        self.documents.upsert(documents.select("rokey", *self.document_values, *ORDER), batch_id)
        self.counters.add(counter_rows(lines.select("day")), batch_id)
        if keep_overwrites:
            self.stored_lines.upsert(lines.withColumn("batch_id", F.unix_seconds("ingest_time"))
                                     .withColumn("line_order", F.struct(*ORDER)), batch_id)

    def _shaped(self, events: DataFrame, store: str) -> DataFrame:
        """Event rows as the client of ``store`` takes them."""
        if store == "cells":
            return exports.event_cells(events, self.epoch_name).withColumn("row_key", F.decode("row", "UTF-8"))
        return ev.document_json(ev.documents(events, self.document))

    def write(self, lines: DataFrame, batch_id: int, on_write_error: str = "fail",
              keep_overwrites: bool = False) -> dict[str, int]:
        """Write accepted lines (one row per record) as batch ``batch_id``.

        The tables come first: events, then documents, then counters.  If one of
        them fails, so does the batch, and the stream repeats it.  Then the batch's rows
        and the new values of its counters are sent to the clients.  ``on_write_error`` says what
        a client's failure does: ``fail`` the batch, or ``skip`` the rows, which stay
        in the outbox for ``resend``.  Returns the number of rows skipped by store.
        """
        if on_write_error not in WRITE_POLICIES:
            raise ValueError(f"on_write_error must be one of {WRITE_POLICIES}")
        spark = lines.sparkSession
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        skipped = {}
        try:
            self._tables(lines, batch_id, keep_overwrites)
            events = ev.event_rows(lines, self.epoch_name)
            for store, client in self.clients.items():
                if store == "counters":
                    raised = counter_rows(lines.select("day")).select("counter_key")
                    rows = self.read_counters(spark).join(raised, "counter_key", "left_semi")
                else:
                    rows = self._shaped(events, store)
                if on_write_error == "fail":
                    exports.send_partitions(rows, client, SENDERS[store])
                    continue
                skipped[store] = self.outbox.keep(refused_keys(rows, KEYS[store], client, SENDERS[store]), store, batch_id)
                if skipped[store]:
                    log.warning("batch %s: %s rows of %s are in the outbox", batch_id, skipped[store], store)
        finally:
            lines.unpersist()
        return skipped

    def resend(self, spark: SparkSession, store: str, client, attempt: str) -> DataFrame:
        """Send what ``store`` (``cells``, ``documents`` or ``counters``) missed; returns what it refuses again.

        Run it while the stream rests, so that no newer row overtakes a current one.
        """
        current = self.read_counters(spark) if store == "counters" else self._shaped(self.read_events(spark), store)
        return self.outbox.resend(current, KEYS[store], store, client, SENDERS[store], attempt)

    def read_events(self, spark: SparkSession) -> DataFrame:
        return self.events.read(spark).select("row_key", *self.event_values)

    def read_documents(self, spark: SparkSession) -> DataFrame:
        return self.documents.read(spark).select(*self.document)

    def read_counters(self, spark: SparkSession) -> DataFrame:
        return self.counters.read(spark).where(F.col("n") > 0)

    def read_overwrites(self, spark: SparkSession) -> DataFrame:
        """Event rows whose line changed between seconds of arrivals, if the job kept them."""
        return ev.overwrites(self.stored_lines.read(spark))


def line_outputs(root: str, index_client=None, counter_client=None) -> IngestOutputs:
    """Outputs of the job that reads bare resolver lines: its event table calls
    the epoch ``millisecond``, and its documents have four fields."""
    return IngestOutputs(root, index_client, counter_client, "millisecond", ev.SHORT_DOCUMENT)
