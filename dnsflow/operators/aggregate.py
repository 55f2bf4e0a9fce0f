"""Aggregations: counters, running sums and latest-by-key.

All of them are declarative Spark aggregates, so each plans as a partial
aggregate before the shuffle and a final one after it.  Hot keys (the total
counter, a forwarder's client address, a popular row key) are absorbed by
the partial step and never land in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_KEY = "dns:total"
DAY_PREFIX = "dns:"


def counter_rows(events: DataFrame, day_col: str = "day") -> DataFrame:
    """Daily counters ``dns:<day>`` and the all-time ``dns:total``.

    One ``rollup`` pass yields both, in batch and in streaming.  A rollup of
    no rows has no rows, so no counter exists until a line is accepted.
    """
    agg = events.rollup(day_col).agg(F.count(F.lit(1)).alias("n"), F.grouping(day_col).alias("g"))
    return agg.select(
        F.when(F.col("g") == 1, F.lit(TOTAL_KEY))
        .otherwise(F.concat(F.lit(DAY_PREFIX), F.col(day_col)))
        .alias("counter_key"),
        F.col("n").cast("bigint").alias("n"),
    ).where(F.col("n") > 0)


def increment_rows(events: DataFrame) -> DataFrame:
    """What each second of arrivals (``batch_id``) adds to the counters of ``counter_rows``."""
    sums = events.withColumn("batch_id", F.unix_seconds("ingest_time")).rollup("batch_id", "day").agg(
        F.count(F.lit(1)).alias("delta"), F.grouping("batch_id").alias("all_batches"), F.grouping("day").alias("all_days"))
    key = F.when(F.col("all_days") == 1, F.lit(TOTAL_KEY)).otherwise(F.concat(F.lit(DAY_PREFIX), F.col("day")))
    return sums.where("all_batches = 0").select("batch_id", key.alias("counter_key"), "delta")


def running_sum(increments: DataFrame, key: str = "counter_key", amount: str = "amount") -> DataFrame:
    """64-bit total per key; a null amount adds 0 but its key still appears."""
    return increments.groupBy(key).agg(
        F.sum(F.coalesce(F.col(amount).cast("bigint"), F.lit(0).cast("bigint"))).alias("total")
    )


def latest_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    values: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """One row per key with the ``values`` of its greatest ``order`` tuple.

    ``max_by`` over a struct of the order columns is a partial aggregate, so
    a key written millions of times is reduced per task before the shuffle.
    Repeated copies of a record carry the same order tuple and the same
    values, so no de-duplication is needed first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order_cols)).alias("_latest")
    )
    return picked.select(*keys, *[F.col("_latest")[v].alias(v) for v in values])
