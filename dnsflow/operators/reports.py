"""Reports over accepted DNS events.

Inputs are accepted events with one row per record (see
``dnsflow.plans.resolver.accepted_events``), carrying whichever of
``day, epoch_seconds, client_ip, query_name, record_type, ip_version,
hour_minute, ingest_time, src_partition, src_offset`` a report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsflow.functions.timefmt import instant, seconds_between, utc_date_of, utc_day
from dnsflow.operators.sequence import with_previous


def counts_by(events: DataFrame, *keys: str) -> DataFrame:
    """Number of lines ``n`` per combination of ``keys``."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def top_per_group(counts: DataFrame, group: str, item: str, k: int = 10) -> DataFrame:
    """The ``k`` largest ``n`` per ``group``, ties by ``item`` ascending.

    ``row_number() <= k`` lets Spark insert a per-task group limit before
    the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(group, "rank", item, "n")


def distinct_per_day(events: DataFrame, value: str, out: str) -> DataFrame:
    return events.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct(value).alias(out)
    )


def approx_distinct_per_day(events: DataFrame, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per day (about 1% error)."""
    return events.groupBy("day").agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def late_line_counts(events: DataFrame) -> DataFrame:
    """Per event day: lines, lines that arrived after the day ended, and the
    largest delay in whole days."""
    arrival = utc_date_of(F.col("ingest_time"))
    delay = F.datediff(arrival, F.to_date("day"))
    return events.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(delay > 0, 1)).alias("n_late"),
        F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def daily_count_revisions(events: DataFrame) -> DataFrame:
    """Counts per (event day, arrival day) with the running count per event day."""
    arrival = utc_date_of(F.col("ingest_time")).cast("string")
    counts = events.groupBy(F.col("day").alias("event_day"), arrival.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("event_day").orderBy("arrival_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn("running_n", F.sum("n").over(w))


def first_seen_names(events: DataFrame) -> DataFrame:
    return events.groupBy("query_name").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("client_ip").alias("n_clients"),
    )


def lag_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile of delivery delay per event day."""
    lag = seconds_between(F.col("ingest_time"), F.col("epoch_seconds"))
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return events.groupBy("day").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q")).select(
        "day", "n_lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )


def heavy_hitters(events: DataFrame, item: str, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of all lines, with their share.

    The total is a scalar subquery over the per-item counts; shares are
    exact, so no item near the threshold is misclassified.
    """
    counts = counts_by(events, item)
    total = counts.select(F.sum("n")).scalar()
    return counts.select(item, (F.col("n") / total).alias("share")).where(
        F.col("share") >= F.lit(min_share)
    )


def peak_second(events: DataFrame) -> DataFrame:
    """Busiest second per day; ties go to the earliest second."""
    per_second = counts_by(events, "day", "epoch_seconds")
    best = F.max_by(F.col("epoch_seconds"), F.struct(F.col("n"), -F.col("epoch_seconds")))
    return per_second.groupBy("day").agg(
        F.sum("n").alias("n_lines"), F.max("n").alias("peak_n"), best.alias("_s")
    ).select("day", "n_lines", "peak_n", instant(F.col("_s")).alias("peak_second"))


def dual_stack_lookups(events: DataFrame) -> DataFrame:
    """Per day, lookups (second, client, name) asking for A and AAAA, or one."""
    ev = events.where(F.col("record_type").isin("A", "AAAA"))
    lookups = ev.groupBy("epoch_seconds", "client_ip", "query_name").agg(
        F.max((F.col("record_type") == "A").cast("int")).alias("a"),
        F.max((F.col("record_type") == "AAAA").cast("int")).alias("aaaa"),
    )
    return lookups.groupBy(utc_day(F.col("epoch_seconds")).alias("day")).agg(
        F.count(F.when((F.col("a") == 1) & (F.col("aaaa") == 1), 1)).alias("n_dual"),
        F.count(F.when((F.col("a") == 1) & (F.col("aaaa") == 0), 1)).alias("n_a_only"),
        F.count(F.when((F.col("a") == 0) & (F.col("aaaa") == 1), 1)).alias("n_aaaa_only"),
    )


def record_type_mix(events: DataFrame) -> DataFrame:
    """Per client and day: lines, A, AAAA and other lookups, and the AAAA
    share, to spot clients that resolve only IPv4 or only IPv6 names.

    One partial aggregate per (client, day); a busy client costs one row
    per task before the shuffle.
    """
    rt = F.col("record_type")
    agg = events.groupBy("client_ip", "day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(rt == "A", 1)).alias("n_a"),
        F.count(F.when(rt == "AAAA", 1)).alias("n_aaaa"),
    )
    return agg.select(
        "client_ip", "day", "n_lines", "n_a", "n_aaaa",
        (F.col("n_lines") - F.col("n_a") - F.col("n_aaaa")).alias("n_other"),
        (F.col("n_aaaa") / F.col("n_lines")).alias("aaaa_share"),
    )


def client_last_seen(events: DataFrame) -> DataFrame:
    order = F.struct("epoch_seconds", "src_partition", "src_offset")
    return events.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("epoch_seconds").alias("_last"),
        F.max_by(F.struct("query_name", "record_type"), order).alias("_pick"),
    ).select(
        "client_ip", "n_lines", instant(F.col("_last")).alias("last_seen"),
        F.col("_pick.query_name").alias("last_query_name"),
        F.col("_pick.record_type").alias("last_record_type"),
    )


def new_clients(events: DataFrame) -> DataFrame:
    """Active and first-time clients per day.

    The window over a client's active days has at most one row per day, so
    a busy client does not concentrate rows in one task.
    """
    active = events.select("client_ip", "day").distinct()
    first = F.min("day").over(Window.partitionBy("client_ip"))
    return active.withColumn("_first", first).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_clients"),
        F.count(F.when(F.col("day") == F.col("_first"), 1)).alias("n_new"),
    )


def case_folded_names(events: DataFrame) -> DataFrame:
    return events.groupBy(F.lower("query_name").alias("name")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("query_name").alias("n_spellings"),
        F.count_distinct("client_ip").alias("n_clients"),
    )


def zone_of(name: Column) -> Column:
    """Last two non-empty dot-separated labels of a lower-cased name."""
    labels = F.filter(F.split(F.lower(name), r"\.", -1), lambda x: x != "")
    n = F.size(labels)
    return (
        F.when(n == 1, F.get(labels, 0))
        .when(n >= 2, F.concat(F.get(labels, n - 2), F.lit("."), F.get(labels, n - 1)))
    )


def zone_counts(events: DataFrame) -> DataFrame:
    return events.withColumn("zone", zone_of(F.col("query_name"))).where(
        F.col("zone").isNotNull()
    ).groupBy("day", "zone").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("client_ip").alias("n_clients")
    )


def lookalikes(lookups: DataFrame) -> DataFrame:
    """Pairs of zones one typing error apart, where ``resembles`` has more clients than ``zone``.

    The error is an inserted, missing, wrong or swapped letter.  Two such names are
    equal once the right letter is taken from one or both, so they meet in a
    join on the names less one letter, and zones are not compared all with all.
    """
    clients = lookups.where("zone is not null").groupBy("zone").agg(F.count_distinct("client_ip").alias("n"))
    # Place 0 stands for the whole name.
    less = F.transform(F.sequence(F.lit(0), F.length("zone")), lambda at: F.struct(at.alias("at"), F.concat(
        F.substring("zone", F.lit(1), at - 1), F.substring("zone", at + 1, F.length("zone"))).alias("rest")))
    parts = clients.select("zone", "n", F.inline(less))
    a, b = parts.alias("a"), parts.alias("b")
    swapped = (F.col("a.at") > 0) & (F.col("b.at") > 0) & (F.abs(F.col("a.at") - F.col("b.at")) <= 1)
    missing = (F.col("a.at") == 0) != (F.col("b.at") == 0)
    near = (F.col("a.rest") == F.col("b.rest")) & (F.col("a.n") < F.col("b.n")) & (swapped | missing)
    return a.join(b, near).select(
        F.col("a.zone").alias("zone"), F.col("b.zone").alias("resembles"), F.col("a.n").alias("n_clients"),
        F.col("b.n").alias("resembles_clients")).distinct()


def sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per client: runs of lines with no pause over ``gap``.

    Lines are reduced once to counts per (client, second, name); from that,
    counts per (client, second).  Starts inside a day come from one window
    over each (client, day), which holds at most 86,400 seconds however
    busy the client is.  A per-(client, day) summary, a few rows per client,
    decides whether each day's first second starts a session and carries
    the latest start across days, so sessions may cross midnight.  The
    per-name counts then join back on (client, second) for the sizes.
    """
    per_name = events.groupBy("client_ip", "epoch_seconds", "query_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    seconds = per_name.groupBy("client_ip", "epoch_seconds").agg(F.sum("n").alias("n"))
    seconds = seconds.withColumn("_day", F.floor(F.col("epoch_seconds") / 86400))
    sec = F.col("epoch_seconds")
    in_day = Window.partitionBy("client_ip", "_day").orderBy("epoch_seconds")
    prev = F.lag(sec).over(in_day)
    marked = seconds.withColumn(
        "_inner_start", F.when(prev.isNotNull() & (sec - prev > gap_seconds), sec)
    ).withColumn(
        "_start_so_far",
        F.max("_inner_start").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    days = marked.groupBy("client_ip", "_day").agg(
        F.min("epoch_seconds").alias("_first"),
        F.max("epoch_seconds").alias("_last"),
        F.max("_inner_start").alias("_last_inner_start"),
    )
    by_day = Window.partitionBy("client_ip").orderBy("_day")
    prev_last = F.lag("_last").over(by_day)
    days = days.withColumn(
        "_first_start",
        F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_seconds), F.col("_first")),
    ).withColumn(
        "_latest_start", F.coalesce(F.col("_last_inner_start"), F.col("_first_start"))
    ).withColumn(
        "_carried",
        F.last("_latest_start", ignorenulls=True).over(
            by_day.rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(
        "client_ip", "_day", F.coalesce(F.col("_first_start"), F.col("_carried")).alias("_day_session")
    )
    assigned = marked.join(days, ["client_ip", "_day"]).select(
        "client_ip", "epoch_seconds",
        F.coalesce(F.col("_start_so_far"), F.col("_day_session")).alias("session"),
    )
    per_session = per_name.join(assigned, ["client_ip", "epoch_seconds"]).groupBy(
        "client_ip", "session"
    ).agg(
        F.max("epoch_seconds").alias("_end"),
        F.sum("n").alias("n_lines"),
        F.count_distinct("query_name").alias("n_names"),
    )
    return per_session.select(
        "client_ip",
        instant(F.col("session")).alias("session_start"),
        instant(F.col("_end")).alias("session_end"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_names").cast("bigint").alias("n_names"),
    )


def burst_windows(events: DataFrame, width: int = 300, step: int = 60, min_lines: int = 10) -> DataFrame:
    """Sliding windows ``[start, start + width)`` per client with at least
    ``min_lines`` lines; starts fall on every multiple of ``step``.

    Lines are pre-aggregated per (client, step slot); each slot then feeds
    the ``width / step`` windows that cover it, and a second partial
    aggregate sums them.
    """
    if width % step:
        raise ValueError("width must be a multiple of step")
    k = width // step
    slots = events.groupBy(
        "client_ip", F.floor(F.col("epoch_seconds") / step).alias("_slot")
    ).agg(F.count(F.lit(1)).alias("n"))
    spread = slots.select(
        "client_ip", "n",
        F.explode(F.sequence(F.col("_slot") - (k - 1), F.col("_slot"))).alias("_w"),
    )
    agg = spread.groupBy("client_ip", "_w").agg(F.sum("n").alias("n")).where(F.col("n") >= min_lines)
    return agg.select(
        "client_ip",
        instant(F.col("_w") * step).alias("window_start"),
        instant(F.col("_w") * step + width).alias("window_end"),
        F.col("n").cast("bigint").alias("n"),
    )


def volume_anomalies(events: DataFrame, min_days: int = 3, threshold: float = 3.0) -> DataFrame:
    """Client-days whose volume departs from the client's usual daily volume.

    A client's usual pattern is the median and the median absolute
    deviation (MAD) of its daily line counts over its active days.  A day is
    flagged when its robust z-score ``|n - median| / (1.4826 * MAD)`` exceeds
    ``threshold`` (the MAD floored at 1 line so flat clients do not flag
    every wobble).  Windows and aggregates run per client over at most one
    row per day.
    """
    daily = counts_by(events, "client_ip", "day")
    stats = daily.groupBy("client_ip").agg(
        F.percentile_approx("n", 0.5, 10000).alias("median_n"),
        F.count(F.lit(1)).alias("n_days"),
    )
    dev = daily.join(stats, "client_ip").withColumn("_absdev", F.abs(F.col("n") - F.col("median_n")))
    mad = dev.groupBy("client_ip").agg(F.percentile_approx("_absdev", 0.5, 10000).alias("mad"))
    scored = dev.join(mad, "client_ip").withColumn(
        "score",
        (F.col("n") - F.col("median_n")) / (F.lit(1.4826) * F.greatest(F.col("mad"), F.lit(1))),
    )
    return scored.where(
        (F.col("n_days") >= min_days) & (F.abs(F.col("score")) > threshold)
    ).select(
        "client_ip", "day", "n", F.col("median_n").cast("double").alias("usual_n"),
        F.col("mad").cast("double").alias("mad"), F.col("score").cast("double").alias("score"),
        F.when(F.col("score") > 0, "high").otherwise("low").alias("direction"),
    )
