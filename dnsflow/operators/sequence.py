"""Ordered, per-key computations that stay safe under key skew.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task; one forwarder or one hot row key can hold a third of all rows.  The
helpers here split each key into buckets of bounded size (a day, an offset
range), compute inside each bucket with a window, and stitch bucket
boundaries together from a small per-bucket summary that has one row per
(key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value on the previous row
    of the same key, rows ordered by ``buckets`` then ``order``.

    ``buckets`` must be non-decreasing along ``order`` within a key (for
    example the day of a time, or ``offset // n``).  Rows inside a bucket use
    a window over that bucket only; the first row of a bucket takes the last
    row of the key's previous non-empty bucket from a per-bucket summary.
    The first row of a key gets nulls.
    """
    keys, buckets, order, values = list(keys), list(buckets), list(order), list(values)
    part = keys + buckets
    w = Window.partitionBy(*part).orderBy(*order)
    inner = df.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(v).over(w).alias("prev_" + v) for v in values],
    )
    last = df.groupBy(*part).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last")
    )
    wk = Window.partitionBy(*keys).orderBy(*buckets)
    boundary = last.select(*part, F.lag("_last").over(wk).alias("_prev_last"))
    return inner.join(boundary, on=part, how="left").select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col("_prev_last")[v]).otherwise(F.col("prev_" + v)).alias("prev_" + v)
          for v in values],
    )


def numbered_changes(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Rows whose ``value`` differs from that on the key's previous row, or
    that are the key's first, rows ordered by ``buckets`` then ``order``.

    Adds ``name``, their 1-based position within the key, and ``is_last``.
    ``value`` must not be null; rows with a null key or bucket are left out.

    Changes are found and counted inside each bucket.  The first row of a
    bucket counts as one until the summary, one row per (key, bucket), shows
    that the bucket before it ended with the same value.

    The summary and the rows it is joined to share the work on ``df`` up to the
    shuffle by bucket, if ``order`` names all columns of ``df`` but the others given.
    """
    keys, buckets, order = list(keys), list(buckets), list(order)
    part = keys + buckets
    w = Window.partitionBy(*part).orderBy(*order)
    # The join would drop these rows on one side only; the sides then differ and are computed apart.
    known = df.where(reduce(and_, [F.col(c).isNotNull() for c in part]))
    previous = known.withColumn("_prev", F.lag(value).over(w))
    changes = previous.where(F.col("_prev").isNull() | (F.col("_prev") != F.col(value))).drop("_prev")
    ends = changes.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_size"),
        F.min_by(value, F.struct(*order)).alias("_first"),
        F.max_by(value, F.struct(*order)).alias("_last"),
    )
    wk = Window.partitionBy(*keys).orderBy(*buckets)
    repeats = F.coalesce(F.col("_first") == F.lag("_last").over(wk), F.lit(False)).cast("int")
    sizes = ends.select(*part, "_size", repeats.alias("_repeats"))
    new = F.sum(F.col("_size") - F.col("_repeats"))
    places = sizes.select(
        *part, "_repeats",
        (new.over(wk.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")).alias("_before"),
        new.over(Window.partitionBy(*keys)).alias("_total"),
    )
    placed = changes.withColumn("_pos", F.row_number().over(w)).join(places, on=part)
    position = F.col("_before") + F.col("_pos")
    return placed.where(F.col("_pos") > F.col("_repeats")).select(
        *df.columns, position.alias(name), (position == F.col("_total")).alias("is_last")
    )
