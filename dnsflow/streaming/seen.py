"""Which records of a topic a stream has taken in, as ranges of offsets.

A landing batch that was written twice repeats records, at times months later.
A stream must not count them again.  Offsets of a topic partition are mostly
gapless, so what was seen is a few ranges per partition.  They grow with the gaps,
not with the records.

The ranges after each batch are a small Parquet table.  Two folders take turns:
batch ``n`` reads those of batch ``n - 1`` and writes its own, so a batch that is
repeated after a failure finds the ranges as they were and keeps the same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsflow.sinks.tables import read_if_written
from dnsflow.sources import RECORD_KEY

# Offsets are looked up and joined into ranges in stretches of this many bits,
# so that one busy partition is spread over many tasks.
STRETCH_BITS = 16
RANGES = "src_partition INT, first BIGINT, last BIGINT"


def _stretch(offset: str):
    return F.shiftright(offset, STRETCH_BITS)


def unseen(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """``records`` whose offset lies in none of the ``ranges`` (``src_partition, first, last``)."""
    rows = records.withColumn("_stretch", _stretch("src_offset"))
    touched = rows.select("src_partition", "_stretch").distinct().alias("t")
    near = touched.join(ranges.alias("r"), (F.col("t.src_partition") == F.col("r.src_partition"))
                        & (_stretch("first") <= F.col("_stretch")) & (_stretch("last") >= F.col("_stretch")))
    near = near.select(F.col("t.src_partition").alias("_partition"), F.col("_stretch").alias("_near"), "first", "last")
    seen = (rows["src_partition"] == near["_partition"]) & (rows["_stretch"] == near["_near"]) & F.col("src_offset").between(
        F.col("first"), F.col("last"))
    return rows.join(near, seen, "left_anti").drop("_stretch")


def ranges_of(records: DataFrame) -> DataFrame:
    """Unbroken ranges of offsets within each stretch."""
    offsets = records.select(*RECORD_KEY, _stretch("src_offset").alias("_stretch"))
    place = F.row_number().over(Window.partitionBy("src_partition", "_stretch").orderBy("src_offset"))
    runs = offsets.withColumn("_run", F.col("src_offset") - place)
    return runs.groupBy("src_partition", "_stretch", "_run").agg(
        F.min("src_offset").alias("first"), F.max("src_offset").alias("last")).select("src_partition", "first", "last")


def merged(ranges: DataFrame) -> DataFrame:
    """As few ranges as cover the same offsets; touching ones become one."""
    order = Window.partitionBy("src_partition").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = ranges.withColumn("_begins", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    groups = begins.withColumn("_group", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return groups.groupBy("src_partition", "_group").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_group")


class SeenRecords:
    """The ranges that one streaming query has seen, under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/turn={batch_id % 2}"

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """The ranges before batch ``batch_id``; ``None`` before the first batch."""
        return read_if_written(batch.sparkSession, self._path(batch_id - 1), RANGES) if batch_id > 0 else None

    def first_arrivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``batch`` (each record once) that no earlier batch had."""
        ranges = self.before(batch, batch_id)
        return batch if ranges is None else unseen(batch, ranges)

    def remember(self, records: DataFrame, batch_id: int) -> None:
        """Add the records of batch ``batch_id``, which were ``first_arrivals``."""
        ranges, earlier = ranges_of(records), self.before(records, batch_id)
        merged(ranges if earlier is None else ranges.unionByName(earlier)).write.mode("overwrite").parquet(self._path(batch_id))
