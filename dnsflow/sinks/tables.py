"""Parquet tables that take a stream's micro-batches and stay quick to read.

Plain Parquet has no row-level update.  A table here is one Parquet folder,
partitioned by ``part``: every batch writes what it adds, and every
``FOLD_EVERY`` batches all earlier writes are folded into one row per key.  A read
takes the last fold and the writes since, so its cost doesn't grow with the
number of batches.  Parts are used again in turn: two for folds, and enough
for writes that none of the last two periods is touched.  A reader thus finds the
same rows before, during and after a fold.

A batch that is written again, as after a failure, replaces what it wrote
before; one that has been folded already changes nothing.  Batch ids belong to one
checkpoint, so each streaming query needs tables of its own.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsflow.operators.aggregate import latest_by_key

log = logging.getLogger(__name__)

FOLD_EVERY = 32  # must stay the same for the life of a table


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``; ``None`` if nothing was written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class FoldedTable(ABC):
    """Rows with ``keys``, written batch by batch, of which a read gives one per key."""

    def __init__(self, path: str, key: str | Sequence[str], values: Sequence[str], value_type: str):
        self.path = path.rstrip("/")
        self.keys = [key] if isinstance(key, str) else list(key)
        self.values = list(values)
        self.value_type = value_type  # of the values of a table without batches
        self._written: int | None = None  # the last batch, once this writer knows it

    @abstractmethod
    def _folded(self, rows: DataFrame) -> DataFrame:
        """One row per key from rows of several batches, in a form that can be folded again."""

    def _marks(self, spark: SparkSession) -> DataFrame | None:
        """The rows that end each write and hold its batch alone.

        Parquet's statistics spare reading the others.
        """
        stored = read_if_written(spark, self.path, "_batch BIGINT, _mark BOOLEAN, part STRING")
        return None if stored is None else stored.where(F.startswith("part", F.lit("write")) & F.col("_mark"))

    def _last_batch(self, spark: SparkSession) -> int | None:
        """The last batch in the table; ``None`` before the first."""
        marks = self._marks(spark)
        return None if marks is None else marks.agg(F.max("_batch")).first()[0]

    def writes(self, spark: SparkSession) -> DataFrame | None:
        """The last fold and the writes since; ``None`` before the first batch."""
        last = self._last_batch(spark)
        return None if last is None else self._since_fold(spark.read.parquet(self.path), last)

    def _since_fold(self, stored: DataFrame, last: int) -> DataFrame:
        start = last // FOLD_EVERY * FOLD_EVERY
        parts = [f"write-{batch % (2 * FOLD_EVERY)}" for batch in range(start, last + 1)]
        fold = (F.col("part") == f"fold-{start // FOLD_EVERY % 2}") & (F.col("_fold") == start)
        written = F.col("part").isin(parts) & (F.col("_batch") >= start)
        return stored.where((fold | written) & ~F.col("_mark")).drop("part", "_fold", "_mark")

    def _store(self, rows: DataFrame, part: str, fold: int | None) -> None:
        rows = rows.withColumn("_fold", F.lit(fold).cast("bigint"))
        rows.write.mode("overwrite").parquet(f"{self.path}/part={part}")

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        spark, batch_id = rows.sparkSession, int(batch_id)
        last = self._written
        if last is None:
            last = self._last_batch(spark)
        start = batch_id // FOLD_EVERY * FOLD_EVERY
        if last is not None and batch_id < last // FOLD_EVERY * FOLD_EVERY:
            log.warning("batch %s is part of %s already", batch_id, self.path)
            return
        if last is not None and last < start:
            earlier = self._folded(self._since_fold(spark.read.parquet(self.path), last)).withColumn("_mark", F.lit(False))
            self._store(earlier, f"fold-{start // FOLD_EVERY % 2}", start)
        rows = rows.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name != "_batch"]
        mark = spark.range(1, numPartitions=1).select(*nothing, F.lit(batch_id).cast("bigint").alias("_batch"), F.lit(True).alias("_mark"))
        self._store(rows.withColumn("_mark", F.lit(False)).unionByName(mark), f"write-{batch_id % (2 * FOLD_EVERY)}", None)
        self._written = batch_id if last is None else max(last, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: its keys and values."""
        rows = self.writes(spark)
        if rows is None:
            columns = [f"`{c}` STRING" for c in self.keys] + [f"`{c}` {self.value_type}" for c in self.values]
            return spark.createDataFrame([], ", ".join(columns))
        return self._folded(rows).select(*self.keys, *self.values)


class KeyedTable(FoldedTable):
    """A table with the latest row of each key.

    The latest row is that of the latest batch, and within a batch that with the
    greatest ``order`` (topic position for message and event tables).  With
    ``by_batch=False`` the order alone decides.
    """

    def __init__(self, path: str, key: str | Sequence[str], values: Sequence[str], order: Sequence[str] = (),
                 value_type: str = "STRING", by_batch: bool = True):
        super().__init__(path, key, values, value_type)
        self.order = list(order)
        self.by_batch = by_batch

    def _folded(self, rows: DataFrame) -> DataFrame:
        order = ["_batch", *self.order] if self.by_batch else self.order
        return latest_by_key(rows, self.keys, [*self.values, *self.order, "_batch"], order)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write the latest row per key of ``df`` as batch ``batch_id``."""
        self._write(latest_by_key(df, self.keys, self.values + self.order, self.order or [F.lit(0)]), batch_id)


class SharedTable:
    """One keyed table that several jobs feed, each into a folder of its own.

    Batch ids of different jobs say nothing about each other, so the greatest
    ``order`` alone decides which write of a key is the latest.
    """

    def __init__(self, path: str, jobs: Sequence[str], key: str, values: Sequence[str], order: Sequence[str]):
        self.parts = {job: KeyedTable(f"{path.rstrip('/')}/{job}", key, values, order, by_batch=False) for job in jobs}

    def read(self, spark: SparkSession) -> DataFrame:
        parts = list(self.parts.values())
        written = [rows for part in parts if (rows := part.writes(spark)) is not None]
        if not written:
            return parts[0].read(spark)
        return latest_by_key(reduce(DataFrame.unionByName, written), parts[0].keys, parts[0].values, parts[0].order)


class SummedTable(FoldedTable):
    """Sums per key, such as counters: each batch adds its increments."""

    def __init__(self, path: str, key: str | Sequence[str] = "counter_key", value: str = "n"):
        super().__init__(path, key, [value], "BIGINT")

    def _folded(self, rows: DataFrame) -> DataFrame:
        value = self.values[0]
        return rows.groupBy(*self.keys).agg(F.sum(value).cast("bigint").alias(value), F.max("_batch").alias("_batch"))

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Record the increments (keys and value) of batch ``batch_id``."""
        self._write(increments.select(*self.keys, *self.values), batch_id)
