"""Intermediate tables in the shared checkpoint folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsflow.sinks.paths import run_dir

MAX_BROADCAST_ROWS = 2_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrow(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A saved ``table`` of ids and little else, marked for broadcast while it is small.

    Up to ``max_rows`` rows it goes to the rows it is joined with; a larger table
    is joined by a shuffle.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
