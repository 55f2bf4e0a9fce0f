"""Habits of clients: lookups on a timer, names looked up together, and odd subdomains.

All take accepted lines.  Repeated lines are reduced to distinct times or
names first, and time is part of every join key and window, so that one client
with a third of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsflow.operators.reports import zone_of
from dnsflow.operators.sequence import with_previous

DAY_SECONDS = 86_400


def lookup_regularity(events: DataFrame) -> DataFrame:
    """Per client and name with three or more times: how evenly its lookups are spaced.

    ``gap_variation`` is the gaps' standard deviation over their mean: 0 for a timer.
    """
    pair = ["client_ip", "query_name"]
    times = events.select(*pair, "epoch_seconds").distinct().withColumn(
        "slot", F.floor(F.col("epoch_seconds") / DAY_SECONDS))
    gaps = with_previous(times, pair, ["slot"], ["epoch_seconds"], ["epoch_seconds"])
    gap = F.col("epoch_seconds") - F.col("prev_epoch_seconds")
    sums = gaps.groupBy(*pair).agg(
        F.count("*").alias("n_times"), F.avg(gap).alias("mean_gap"), F.stddev_pop(gap).alias("deviation"))
    return sums.where("n_times >= 3").select(
        *pair, "n_times", "mean_gap", (F.col("deviation") / F.col("mean_gap")).alias("gap_variation"))


def names_together(events: DataFrame, window: int = 10) -> DataFrame:
    """Pairs of names that a client looks up at most ``window`` seconds apart.

    The earlier lookup of a pair goes to its own slot of time and the next,
    where it meets the later one.  Lookups of the same second meet once.
    """
    looked = events.select("client_ip", "epoch_seconds", "query_name").distinct()
    slot = F.floor(F.col("epoch_seconds") / window)
    early = looked.select("*", F.explode(F.array(slot, slot + 1)).alias("slot")).alias("a")
    late = looked.select("*", slot.alias("slot")).alias("b")
    a, b = F.col("a.query_name"), F.col("b.query_name")
    apart = F.col("b.epoch_seconds") - F.col("a.epoch_seconds")
    meet = [F.col("a.client_ip") == F.col("b.client_ip"), F.col("a.slot") == F.col("b.slot"),
            a != b, apart.between(0, window), (apart > 0) | (a < b)]
    pairs = early.join(late, meet).select(
        F.col("a.client_ip").alias("client_ip"), F.least(a, b).alias("name_a"), F.greatest(a, b).alias("name_b"))
    by_client = pairs.groupBy("name_a", "name_b", "client_ip").agg(F.count("*").alias("n"))
    return by_client.groupBy("name_a", "name_b").agg(F.count("*").alias("n_clients"), F.sum("n").alias("n_meetings"))


def tunnel_indicators(events: DataFrame) -> DataFrame:
    """Per client and zone: lines, distinct subdomains, their bytes, and the entropy of their characters.

    A subdomain's own figures travel with its first character, so one pass of
    counting characters gives everything.
    """
    labels = F.filter(F.split(F.lower("query_name"), r"\.", -1), lambda x: x != "")
    sub = F.array_join(F.slice("labels", 1, F.greatest(F.size("labels") - 2, F.lit(0))), ".")
    keys = ["client_ip", "zone"]
    subs = events.select("client_ip", zone_of(F.col("query_name")).alias("zone"), labels.alias("labels")).where(
        F.size("labels") > 2).select(*keys, sub.alias("sub")).groupBy(*keys, "sub").agg(F.count("*").alias("n_lines"))
    first = F.col("place") == 0
    characters = subs.select("*", F.posexplode(F.split("sub", "")).alias("place", "character")).groupBy(*keys, "character").agg(
        F.count("*").alias("n"), F.sum(F.when(first, F.col("n_lines")).otherwise(0)).alias("n_lines"),
        F.count_if(first).alias("n_subs"), F.sum(F.when(first, F.octet_length("sub")).otherwise(0)).alias("sub_bytes"))
    total = F.sum("n")
    entropy = F.when(F.count("*") == 1, 0.0).otherwise(F.log2(total) - F.sum(F.col("n") * F.log2("n")) / total)
    return characters.groupBy(*keys).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_subs").alias("n_subs"), F.sum("sub_bytes").alias("sub_bytes"),
        entropy.alias("entropy"))
