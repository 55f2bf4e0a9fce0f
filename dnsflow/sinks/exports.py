"""Exports to external stores: wide-column cells and search documents.

The cell and document layouts are plain DataFrames, so they can be written
as tables, checked, or sent on.  Sending goes through a client the caller
supplies: a factory called once per Spark task (clients are not
serialisable), which receives rows in bounded chunks, so a task never holds
more than ``chunk_rows`` rows in Python and the export runs in parallel on
every executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAMILY = "fileInfo"

# Qualifiers of the event table's cells, in the order they are written.
EVENT_QUALIFIERS = ("date", "hour", "timestamp", "clientIp", "requestAddress", "ipVersion", "message")


def utf8(c: Column) -> Column:
    return F.encode(c, "UTF-8")


def long_bytes(c: Column) -> Column:
    """A BIGINT as 8 big-endian two's-complement bytes.

    ``hex`` of a negative BIGINT already gives its 16-digit two's
    complement, so left-padding to 16 digits covers every value.
    """
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))


def message_cells(messages: DataFrame) -> DataFrame:
    """One ``fileInfo:message`` cell per row of a message table."""
    return messages.select(
        utf8(F.col("row_key")).alias("row"),
        F.lit(FAMILY).alias("family"),
        F.lit("message").alias("qualifier"),
        utf8(F.col("message")).alias("cell"),
    )


def event_cells(events: DataFrame, epoch_column: str = "timestamp") -> DataFrame:
    """Seven cells per event row; the epoch cell holds 8 big-endian bytes.

    ``stack`` turns the seven value columns into rows inside one
    projection, with no shuffle.
    """
    pairs = []
    for q in EVENT_QUALIFIERS:
        src = epoch_column if q == "timestamp" else q
        value = long_bytes(F.col(src)) if q == "timestamp" else utf8(F.col(src))
        pairs += [F.lit(q if q != "timestamp" else epoch_column), value]
    stacked = events.select(
        utf8(F.col("row_key")).alias("row"),
        F.stack(F.lit(len(EVENT_QUALIFIERS)), *pairs).alias("qualifier", "cell"),
    )
    return stacked.select("row", "qualifier", F.lit(FAMILY).alias("family"), "cell")


def _chunks(rows: Iterable, size: int):
    chunk = []
    for r in rows:
        chunk.append(r)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def send_partitions(
    df: DataFrame,
    client_factory: Callable[[], object],
    send: Callable[[object, Sequence], None],
    chunk_rows: int = 1000,
) -> None:
    """Send every row of ``df`` through per-task clients, in chunks.

    ``client_factory()`` builds a client in each task; ``send(client,
    rows)`` writes one chunk; a client with a ``close`` method is closed
    when its task ends.
    """

    def run(rows):
        client = client_factory()
        try:
            for chunk in _chunks(rows, chunk_rows):
                send(client, chunk)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(run)


def put_cells(client, cells: Sequence) -> None:
    """Put cells into a wide-column store: ``client.put`` takes a list of ``(row, family, qualifier, cell)``."""
    client.put([(c.row, c.family, c.qualifier, c.cell) for c in cells])


def put_documents(client, documents: Sequence) -> None:
    """Index documents: ``client.index`` takes a list of ``(id, json_body)``."""
    client.index([(document.rokey, document.doc) for document in documents])


def set_counters(client, counters: Sequence) -> None:
    """Set counters: ``client.set`` takes a list of ``(counter_key, n)``.

    ``n`` is a counter's value, not an increment, so sending a batch again
    after a failure changes nothing.
    """
    client.set([(counter.counter_key, int(counter.n)) for counter in counters])


def add_increments(client, increments: Sequence) -> None:
    """Raise counters: ``client.add`` takes a list of ``(counter_key, delta, batch_id)``.

    An increment that is sent twice must not count twice.  So the store keeps,
    beside each counter, the last batch that raised it, and the client passes over
    increments of that batch or an earlier one.  It does both in one transaction
    per counter.
    """
    client.add([(row.counter_key, int(row.delta), int(row.batch_id)) for row in increments])


def export_cells(cells: DataFrame, client_factory, chunk_rows: int = 1000) -> None:
    """Put cells (``row, family, qualifier, cell``) through a wide-column
    store client whose ``put(rows)`` takes a list of such tuples."""
    send_partitions(cells.select("row", "family", "qualifier", "cell"), client_factory, put_cells, chunk_rows)


def index_documents(docs_json: DataFrame, client_factory, chunk_rows: int = 1000) -> None:
    """Bulk-index ``rokey, doc`` pairs through a search index client (see ``put_documents``)."""
    send_partitions(docs_json.select("rokey", "doc"), client_factory, put_documents, chunk_rows)
