"""Compare what the three ingest paths made of the same log lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsflow.functions import lines as L
from dnsflow.operators import envelopes as env
from dnsflow.operators.lines import with_line_status
from dnsflow.sources import distinct_records

PATHS = ("line", "shipper", "wrapped")


def _lookups(records: DataFrame) -> DataFrame:
    """Each record with its ``lookup``: client, name and type as its path reads them; null if rejected."""
    t = F.col("t")
    in_line = F.struct(L.token(t, 3).alias("client"), L.chop_last(L.token(t, 4)).alias("name"), L.token(t, 5).alias("type"))
    in_envelope = F.struct(F.col("client_ip").alias("client"), L.chop_last(F.col("query_name")).alias("name"),
                           F.col("record_type").alias("type"))
    line, shipper, wrapped = (records.where(F.col("path") == path) for path in PATHS)
    # An unusable wrapped envelope has a null line, which fails the line's own checks.
    read = [
        (with_line_status(line), in_line),
        (env.with_shipper_status(shipper), in_envelope),
        (with_line_status(env.with_unwrapped_line(wrapped), "line"), in_line),
    ]
    columns = ["src_partition", "src_offset", "path", "origin_host", "origin_line"]
    return reduce(DataFrame.unionByName, (
        df.select(*columns, F.when(F.col("status") == L.OK, lookup).alias("lookup")) for df, lookup in read))


def path_comparison(records: DataFrame) -> DataFrame:
    """Per log line: its records on each path, its distinct lookups, and whether the paths agree.

    ``status`` is ``lost`` where a path has no record of the line, ``rejected``
    where it has none that its job accepts, ``differs`` where accepted records
    disagree, else ``same``.
    """
    on = {path: F.col("path") == path for path in PATHS}
    used = F.col("lookup").isNotNull()
    lines = distinct_records(_lookups(records)).groupBy("origin_host", "origin_line").agg(
        *(F.count_if(here).alias(f"n_{path}") for path, here in on.items()),
        *(F.count_if(here & used).alias(f"used_{path}") for path, here in on.items()),
        F.count_distinct("lookup").alias("n_lookups"))
    fewest = {kind: F.least(*(f"{kind}_{path}" for path in PATHS)) for kind in ("n", "used")}
    status = F.when(fewest["n"] == 0, "lost").when(fewest["used"] == 0, "rejected").when(
        F.col("n_lookups") > 1, "differs").otherwise("same")
    return lines.select("origin_host", "origin_line", *(f"n_{path}" for path in PATHS), "n_lookups", status.alias("status"))
