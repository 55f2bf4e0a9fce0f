"""Rows that an external store refused, kept until they can be sent again.

A job writes its Spark tables first; those hold everything.  What goes to a
search index or another store is sent from them through a client.  When the
client fails and the job's policy is to carry on, the keys that were not taken
go to the outbox, and ``pending`` gives them until a later run has sent them.
Only keys are kept: the rows themselves are read from the tables when they are
sent, so an old row never replaces a newer one in the store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsflow.sinks.tables import read_if_written

WRITE_POLICIES = ("fail", "skip")


def refused_keys(rows: DataFrame, key: str, client_factory: Callable[[], object],
                 send: Callable[[object, Sequence], None], chunk_rows: int = 1000) -> DataFrame:
    """Send ``rows`` in chunks through one client per task; the ``key`` and ``error`` of those not taken.

    A chunk that fails is refused as a whole, and the next one gets a new client.
    Rows are sent whenever the result is computed, so the store must not
    mind to get one twice.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = None
        for batch in batches:
            for at in range(0, len(batch), chunk_rows):
                chunk = batch.iloc[at : at + chunk_rows]
                try:
                    client = client or client_factory()
                    send(client, list(chunk.itertuples(index=False)))
                except Exception as error:
                    client = None
                    yield pd.DataFrame({"key": chunk[key], "error": f"{type(error).__name__}: {error}"})
        if hasattr(client, "close"):
            client.close()

    return rows.mapInPandas(run, "key string, error string")


class Outbox:
    """Keys refused by each of a job's stores, under ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def keep(self, refused: DataFrame, store: str, batch_id: int) -> int:
        """Note what ``store`` refused of batch ``batch_id``; returns the number of keys."""
        folder = f"{self.path}/refused/store={store}/batch={int(batch_id)}"
        refused.distinct().write.mode("overwrite").parquet(folder)
        return refused.sparkSession.read.schema("key string").parquet(folder).count()

    def pending(self, spark: SparkSession, store: str) -> DataFrame:
        """``key`` and ``batch`` of what ``store`` refused and was not sent since."""
        refused = read_if_written(spark, f"{self.path}/refused/store={store}")
        if refused is None:
            return spark.createDataFrame([], "key string, batch long")
        refused = refused.select("key", F.col("batch").cast("long").alias("batch")).distinct()
        sent = read_if_written(spark, f"{self.path}/sent/store={store}")
        return refused if sent is None else refused.join(sent, ["key", "batch"], "left_anti")

    def resend(self, current: DataFrame, key: str, store: str, client_factory: Callable[[], object],
               send: Callable[[object, Sequence], None], attempt: str) -> DataFrame:
        """Send the ``current`` rows of all pending keys; returns what is refused again.

        ``attempt`` names this run.  An attempt that is repeated replaces its own
        notes.  What is refused again stays pending.
        """
        spark = current.sparkSession
        pending = self.pending(spark, store)
        waiting = pending.select("key").distinct()
        rows = current.join(waiting, current[key] == waiting["key"], "left_semi")
        folder = f"{self.path}/attempts/store={store}/attempt={attempt}"
        refused_keys(rows, key, client_factory, send).write.mode("overwrite").parquet(folder)
        refused = spark.read.parquet(folder)
        pending.join(refused, "key", "left_anti").write.mode("append").parquet(f"{self.path}/sent/store={store}")
        return refused
