"""Operators on the two-sided resolver log, which has a line for each query and each reply.

Nothing ties a reply to its query but client, name, type and time, and either
line may arrive first or days late.  All steps therefore go by event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsflow.functions import lines as L
from dnsflow.functions.timefmt import utc_day
from dnsflow.operators.lines import with_tokens
from dnsflow.operators.reports import zone_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
EVENT_COLUMNS = [
    "src_partition", "src_offset", "side", "epoch_seconds", "client_ip", "query_name", "record_type",
    "response_code", "latency_seconds", "from_cache", "answer_bytes",
]


def with_side(records: DataFrame) -> DataFrame:
    """Add ``t``, ``epoch_seconds`` and ``side``: ``query``, ``reply``, or null for unusable lines."""
    df = with_tokens(records)
    epoch = L.epoch_value(L.chop_first_last(L.token(F.col("t"), 0)))
    df = df.select("*", F.explode(F.array(epoch)).alias("epoch_seconds"))
    mark, n = L.token(F.col("t"), 2), F.size("t")
    side = F.when((mark == "query:") & (n >= 6), "query").when((mark == "reply:") & (n >= 8), "reply")
    usable = L.valid_epoch(F.col("epoch_seconds")) & (F.length(L.token(F.col("t"), 4)) > 0)
    return df.withColumn("side", F.when(usable, side))


def _number(text: Column, pattern: str, kind: str) -> Column:
    return F.when(F.rlike(text, F.lit(rf"\A{pattern}\z")), text.try_cast(kind))


def lookup_events(records: DataFrame) -> DataFrame:
    """Typed events of all usable lines (copies kept); what only replies have is null for queries."""
    t = F.col("t")
    reply = {
        "response_code": L.token(t, 7),
        "latency_seconds": _number(L.token(t, 8), r"[0-9]{1,9}(?:\.[0-9]{1,9})?", "double"),
        "from_cache": F.when(L.token(t, 9) == "1", True).when(L.token(t, 9) == "0", False),
        "answer_bytes": _number(L.token(t, 10), "[0-9]{1,9}", "bigint"),
    }
    return with_side(records).where(F.col("side").isNotNull()).select(
        "src_partition", "src_offset", "side", "epoch_seconds",
        L.token(t, 3).alias("client_ip"), L.chop_last(L.token(t, 4)).alias("query_name"),
        L.token(t, 5).alias("record_type"),
        *(F.when(F.col("side") == "reply", value).alias(name) for name, value in reply.items()),
    )


def rejected_lines(records: DataFrame) -> DataFrame:
    """The records, unchanged, that ``lookup_events`` leaves out."""
    return with_side(records).where(F.col("side").isNull()).select(records.columns)


def response_codes(replies: DataFrame) -> DataFrame:
    """Per UTC day and zone: replies, and how many and which share of them failed."""
    code = F.col("response_code")
    counts = replies.select(
        utc_day(F.col("epoch_seconds")).alias("day"), zone_of(F.col("query_name")).alias("zone"), "response_code"
    ).where("zone is not null").groupBy("day", "zone").agg(
        F.count("*").alias("n_replies"),
        F.count_if(code == "NXDOMAIN").alias("n_nxdomain"),
        F.count_if(code == "SERVFAIL").alias("n_servfail"),
    )
    return counts.select("*", (F.col("n_nxdomain") / F.col("n_replies")).alias("nxdomain_share"),
                         (F.col("n_servfail") / F.col("n_replies")).alias("servfail_share"))


def slow_zones(replies: DataFrame, slow: float = 1.0, accuracy: int = 10_000) -> DataFrame:
    """Per zone: replies that were not cached, slow ones, and the median and 95th percentile in seconds."""
    latency = F.col("latency_seconds")
    rows = replies.where(~F.col("from_cache") & latency.isNotNull()).withColumn("zone", zone_of(F.col("query_name")))
    return rows.where("zone is not null").groupBy("zone").agg(
        F.count("*").alias("n_replies"), F.count_if(latency >= slow).alias("n_slow"),
        F.percentile_approx(latency, [0.5, 0.95], accuracy).alias("q"),
    ).select("zone", "n_replies", "n_slow", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def unanswered(events: DataFrame, wait: int = 5) -> DataFrame:
    """Queries without a reply from their own second to ``wait`` seconds later (copies kept).

    Time is cut into slots of ``wait + 1`` seconds and a reply goes to the one
    or two slots of the queries it can answer.  Slots are part of the join key,
    so a client that sends a third of all queries is spread over many tasks.
    """
    width = wait + 1
    name = F.translate("query_name", UPPER, LOWER).alias("name")
    epoch = F.col("epoch_seconds")
    replies = events.where("side = 'reply'").select("client_ip", "record_type", name, epoch.alias("replied")).distinct()
    slots = F.array_distinct(F.array(F.floor((F.col("replied") - wait) / width), F.floor(F.col("replied") / width)))
    replies = replies.select("*", F.explode(slots).alias("slot")).alias("r")
    queries = events.where("side = 'query'").select("*", name, F.floor(epoch / width).alias("slot")).alias("q")
    same = [F.col(f"q.{c}") == F.col(f"r.{c}") for c in ("client_ip", "record_type", "name", "slot")]
    in_time = F.col("r.replied").between(F.col("q.epoch_seconds"), F.col("q.epoch_seconds") + wait)
    return queries.join(replies, [*same, in_time], "left_anti").select(
        "src_partition", "src_offset", "epoch_seconds", "client_ip", "query_name", "record_type")


def generated_names(replies: DataFrame) -> DataFrame:
    """Per client: the missing names it asked for, and their mean ``surprise``.

    A name's surprise is that of its neighbouring letters, in bits, going by how often
    letters follow each other in the names that exist.  Names made by a
    program have unusual neighbours.
    """
    named = replies.select("client_ip", F.lower("query_name").alias("name"), "response_code")
    known = named.where("response_code = 'NOERROR'").select("name").distinct()
    asked = named.where("response_code = 'NXDOMAIN'").select("client_ip", "name").distinct().join(known, "name", "left_anti")
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.length("name") - 1), lambda at: F.struct(
        F.substring("name", at, F.lit(1)).alias("a"), F.substring("name", at + 1, F.lit(1)).alias("b"))))
    several = F.length("name") > 1
    pairs = known.where(several).select(pair.alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("n"))
    letter = F.explode(F.transform(F.sequence(F.lit(1), F.length("name")), lambda at: F.substring("name", at, F.lit(1))))
    letters = known.where("name != ''").select(letter.alias("letter")).agg(
        (F.count_distinct("letter") + 1).alias("v")).first()["v"]
    firsts = pairs.groupBy("a").agg(F.sum("n").alias("n_first"))
    missing = asked.select("name").distinct()
    scored = missing.where(several).select("name", pair.alias("p")).select("name", "p.a", "p.b")
    scored = scored.join(pairs, ["a", "b"], "left").join(firsts, "a", "left")
    chance = (F.coalesce("n", F.lit(0)) + 1) / (F.coalesce("n_first", F.lit(0)) + F.lit(letters))
    surprise = scored.groupBy("name").agg(F.avg(-F.log2(chance)).alias("surprise"))
    return asked.join(surprise, "name", "left").groupBy("client_ip").agg(
        F.count("*").alias("n_missing"), F.avg(F.coalesce("surprise", F.lit(0.0))).alias("surprise"))
